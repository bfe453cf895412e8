WITH days AS (SELECT symbol, day_return AS y, avg(day_return) OVER (PARTITION BY trade_date) AS x
              FROM ${daily_returns}),
fits AS (
    SELECT symbol, count(*) AS n_days, regr_slope(y, x) AS beta, regr_intercept(y, x) AS alpha,
           if(min(y) < max(y), corr(y, x), NULL) AS corr
    FROM days
    GROUP BY ALL
    HAVING count(*) >= 10 AND min(x) < max(x)
)
SELECT symbol, n_days, beta, alpha, sqrt(avg(pow(y - alpha - beta * x, 2))) AS residual_volatility,
       corr
FROM fits JOIN days USING (symbol)
GROUP BY symbol, n_days, beta, alpha, corr
