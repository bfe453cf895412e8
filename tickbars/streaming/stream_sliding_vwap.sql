SELECT symbol, strftime(time_bucket(INTERVAL 5 MINUTE, ts) - to_minutes(back),
                        '%Y%m%d%H%M%S%g')::BIGINT AS moment,
       count(*) AS n_ticks, sum(t.volume)::BIGINT AS volume,
       sum(price * t.volume) / sum(t.volume) AS vwap
FROM ${timed_ticks} t, (VALUES (0), (5), (10)) AS periods(back)
WHERE isfinite(price) AND price > 0 AND t.volume > 0
GROUP BY 1, 2
