-- The returns between consecutive "matches".
SELECT * EXCLUDE (q1, q2), (p1 - q1) / q1 AS r1, (p2 - q2) / q2 AS r2
FROM (
    SELECT *, lag(p1) OVER w AS q1, lag(p2) OVER w AS q2
    FROM matches
    WINDOW w AS (PARTITION BY sec1, sec2, width_ms, shift ORDER BY moment)
)
WHERE q1 != 0 AND q2 != 0
