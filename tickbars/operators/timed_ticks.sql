-- Feed rows with a symbol and a real moment.
SELECT * REPLACE (try_cast(moment AS BIGINT) AS moment),
       ts::DATE AS trade_date, date_diff('millisecond', date_trunc('day', ts), ts) AS ms
FROM (SELECT *, try_strptime(moment, '%Y%m%d%H%M%S%g') AS ts FROM ticks)
WHERE symbol IS NOT NULL AND regexp_full_match(moment, '[0-9]{17}') AND year(ts) >= 1
