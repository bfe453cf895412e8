WITH bars AS ${five_minute_bars},
returns AS (
    SELECT sec1, sec2, p1 / lag(p1) OVER w - 1 AS r1, p2 / lag(p2) OVER w - 1 AS r2
    FROM ${shared_bars}
    WINDOW w AS (PARTITION BY sec1, sec2, trade_date ORDER BY moment)
), scaled AS (
    SELECT *, r1 * r2 / nullif(sqrt(sum(r1 * r1) OVER w * sum(r2 * r2) OVER w), 0) AS part
    FROM returns
    WINDOW w AS (PARTITION BY sec1, sec2)
)
SELECT sec1, sec2, count(part) AS n_returns, sum(if(r1 > 0 AND r2 > 0, part, 0)) AS both_up,
       sum(if(r1 < 0 AND r2 < 0, part, 0)) AS both_down, sum(if(part < 0, part, 0)) AS opposed,
       sum(part) AS realized_corr
FROM scaled
GROUP BY ALL
HAVING n_returns >= 10
