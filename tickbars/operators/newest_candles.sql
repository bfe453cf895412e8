-- Each archived candle as its latest run wrote it; ts is null unless the moment is real.
SELECT symbol, moment, open_price AS open, high_price AS high, low_price AS low,
       close_price AS close, run_id, count(*) OVER w AS n_versions,
       if(moment >= 10000000000000000 AND moment < 100000000000000000,
          try_strptime(moment::VARCHAR, '%Y%m%d%H%M%S%g'), NULL) AS ts,
       ts::DATE AS trade_date
FROM (SELECT DISTINCT * FROM candle_archive)
WINDOW w AS (PARTITION BY symbol, moment)
QUALIFY run_id = max(run_id) OVER w
