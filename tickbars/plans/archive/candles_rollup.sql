SELECT symbol, width_ms::BIGINT AS width_ms,
       strftime(time_bucket(to_milliseconds(width_ms), ts), '%Y%m%d%H%M%S%g')::BIGINT AS moment,
       first(open ORDER BY ts) AS open, max(high) AS high, min(low) AS low,
       last(close ORDER BY ts) AS close, count(*) AS n_candles
FROM ${newest_candles} c, (VALUES (900000), (3600000), (86400000)) AS widths(width_ms)
WHERE ts IS NOT NULL AND isfinite(c.open) AND isfinite(c.high) AND isfinite(c.low)
  AND isfinite(c.close)
GROUP BY 1, 2, 3
