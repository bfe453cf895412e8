WITH used AS ${valid_ticks}, widths(width_ms) AS (VALUES (1000), (5000), (10000))
SELECT symbol, width_ms, moment, close FROM ${bars}
