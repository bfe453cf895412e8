WITH bars AS ${five_minute_bars},
returns AS (
    SELECT *, (p1 - lag(p1) OVER w) / lag(p1) OVER w AS r1,
           (p2 - lag(p2) OVER w) / lag(p2) OVER w AS r2
    FROM ${shared_bars}
    WINDOW w AS (PARTITION BY sec1, sec2, trade_date ORDER BY moment)
), days AS (
    SELECT sec1, sec2, trade_date, count(r1) AS n_returns, corr(r1, r2) AS corr
    FROM returns
    GROUP BY ALL
    HAVING min(r1) < max(r1) AND min(r2) < max(r2)
)
SELECT *, lag(trade_date) OVER w AS previous_date, lag(corr) OVER w AS previous_corr,
       (n_returns >= 10 AND lag(n_returns) OVER w >= 10
        AND abs(corr - previous_corr) > 0.5) IS TRUE AS is_break
FROM days
WINDOW w AS (PARTITION BY sec1, sec2 ORDER BY trade_date)
