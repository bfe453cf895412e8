WITH used AS (SELECT * FROM ${positive_ticks} WHERE hour(ts) BETWEEN 10 AND 17),
widths(width_ms) AS (VALUES (1000), (5000), (10000)),
returns AS (
    SELECT symbol, width_ms, row_number() OVER w AS place,
           (close - lag(close) OVER w) / lag(close) OVER w AS r
    FROM ${bars}
    WINDOW w AS (PARTITION BY symbol, width_ms ORDER BY moment)
    QUALIFY r IS NOT NULL
), earlier AS (
    SELECT symbol, width_ms, shift, place + shift AS place, r AS r_before
    FROM returns, range(1, 6) AS shifts(shift)
)
SELECT symbol, (width_ms // 1000)::INT AS width, shift::INT AS shift, count(*) AS n_pairs,
       corr(r, r_before) AS corr
FROM returns JOIN earlier USING (symbol, width_ms, place)
GROUP BY ALL
HAVING min(r) < max(r) AND min(r_before) < max(r_before)
