WITH used AS ${line_ticks}, widths(width_ms) AS (VALUES (1000), (5000), (10000)), bars AS ${bars},
shifts(shift) AS (SELECT * FROM range(-5, 6)),
matches AS (SELECT * FROM ${shifted_matches} WHERE in_main_session)
SELECT sec1, sec2, (width_ms // 1000)::INT AS width, abs(shift) AS shift, corr
FROM ${pair_correlations}
