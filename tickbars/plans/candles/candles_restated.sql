WITH widths(width_ms) AS (VALUES (300000)),
corrected AS (
    WITH used AS ${valid_ticks}
    SELECT * REPLACE (amended_price AS price) FROM ${noticed_ticks} WHERE NOT is_cancelled
), published AS (WITH used AS ${valid_ticks} SELECT * FROM ${bars}),
rebuilt AS (WITH used AS (SELECT * FROM corrected) SELECT * FROM ${bars})
SELECT symbol, moment, if(r.close IS NULL, 'deleted', 'updated') AS change,
       r.open, r.high, r.low, r.close, p.close AS old_close
FROM published p LEFT JOIN rebuilt r USING (symbol, moment)
WHERE [p.open, p.high, p.low, p.close] IS DISTINCT FROM [r.open, r.high, r.low, r.close]
