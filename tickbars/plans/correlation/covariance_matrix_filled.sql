WITH returns AS (
    SELECT symbol, moment, (close - lag(close) OVER w) / lag(close) OVER w AS r
    FROM ${five_minute_bars}
    WINDOW w AS (PARTITION BY symbol ORDER BY moment)
), filled AS (
    SELECT symbol, moment, coalesce(r, 0) AS r
    FROM (SELECT DISTINCT symbol FROM returns) CROSS JOIN (SELECT DISTINCT moment FROM returns)
    LEFT JOIN returns USING (symbol, moment)
)
SELECT a.symbol AS sec1, b.symbol AS sec2, count(*) AS n_bars, covar_pop(a.r, b.r) AS covariance,
       if(min(a.r) < max(a.r) AND min(b.r) < max(b.r), corr(a.r, b.r), NULL) AS corr
FROM filled a JOIN filled b ON a.moment = b.moment AND a.symbol <= b.symbol
GROUP BY ALL
