WITH used AS (SELECT * FROM ${line_ticks} WHERE hour(ts) BETWEEN 10 AND 17),
widths(width_ms) AS (VALUES (300000))
SELECT symbol, moment, open, high, low, close, n_ticks FROM ${bars}
