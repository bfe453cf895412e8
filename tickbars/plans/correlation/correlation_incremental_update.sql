WITH used AS (SELECT * FROM ${valid_ticks} WHERE hour(ts) BETWEEN 10 AND 19),
widths(width_ms) AS (VALUES (30000)), bars AS ${bars}, matches AS ${shared_bars}
SELECT DISTINCT ON (sec1, sec2, trade_date) sec1, sec2, trade_date, count(*) OVER w AS n_returns,
       if(min(r1) OVER w < max(r1) OVER w AND min(r2) OVER w < max(r2) OVER w,
          corr(r1, r2) OVER w, NULL) AS corr
FROM ${pair_returns}
WINDOW w AS (PARTITION BY sec1, sec2 ORDER BY trade_date)
