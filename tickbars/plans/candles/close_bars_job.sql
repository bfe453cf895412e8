WITH used AS (
    SELECT * FROM ${line_ticks} WHERE year(ts) BETWEEN 1900 AND 2019 AND hour(ts) BETWEEN 10 AND 19
), widths(width_ms) AS (VALUES (30000))
SELECT symbol, moment, width_ms, 0 AS shift, close FROM ${bars}
