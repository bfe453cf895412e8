WITH used AS ${valid_ticks},
selected AS MATERIALIZED (
    SELECT * REPLACE (coalesce(width_ms, 300000) AS width_ms)
    FROM candle_settings, (SELECT DISTINCT symbol FROM used)
    WHERE try(regexp_full_match(symbol, coalesce(securities, '.*'))) AND coalesce(width_ms, 1) > 0
), bars AS (
    SELECT run_name, symbol, trade_date + to_milliseconds(ms // width_ms * width_ms) AS start,
           first(price ORDER BY ts, deal_id, price) AS open, max(price) AS high, min(price) AS low,
           last(price ORDER BY ts, deal_id, price) AS close
    FROM used JOIN selected USING (symbol)
    WHERE moment // 1000000000 >= coalesce(date_from, 19000101)
      AND moment // 1000000000 < coalesce(date_to, 20200101)
      AND hour(ts) * 100 + minute(ts) >= coalesce(time_from, 1000)
      AND hour(ts) * 100 + minute(ts) < coalesce(time_to, 1800)
    GROUP BY ALL
)
SELECT run_name, symbol, strftime(start, '%Y%m%d%H%M%S%g')::BIGINT AS moment,
       round(COLUMNS('^(open|high|low|close)$')::VARCHAR::DECIMAL(38, 20), 1)::DOUBLE
FROM bars
