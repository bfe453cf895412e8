WITH used AS (
    SELECT * FROM ${line_ticks} WHERE year(ts) BETWEEN 1900 AND 2019 AND hour(ts) BETWEEN 10 AND 19
), widths(width_ms) AS (VALUES (30000)), bars AS ${bars}, matches AS ${shared_bars}
SELECT row_number() OVER (ORDER BY round(abs(corr), 10) DESC, sec1, sec2) AS position,
       sec1, sec2, width_ms, corr
FROM ${pair_correlations}
WHERE corr IS NOT NULL
