WITH used AS ${valid_ticks}, widths(width_ms) AS (VALUES (10000)), bars AS ${bars},
shifts(shift) AS (VALUES (-1), (0), (1)),
matches AS (SELECT * FROM ${shifted_matches} WHERE in_main_session)
SELECT sec1, sec2, shift, moment, p1, p2, r1, r2 FROM ${pair_returns}
