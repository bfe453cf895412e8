WITH used AS (
    SELECT * FROM ${line_ticks} WHERE year(ts) BETWEEN 1900 AND 2019 AND hour(ts) BETWEEN 10 AND 17
), widths(width_ms) AS (VALUES (300000))
SELECT symbol, moment,
       round(COLUMNS('^(open|high|low|close)$')::VARCHAR::DECIMAL(38, 20), 1)::DOUBLE
FROM ${bars}
