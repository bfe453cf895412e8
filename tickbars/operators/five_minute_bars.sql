-- Five-minute candles of the ticks with a positive price.
WITH used AS ${positive_ticks}, widths(width_ms) AS (VALUES (300000))
SELECT * FROM ${bars}
