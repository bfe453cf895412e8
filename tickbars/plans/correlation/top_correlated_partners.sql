WITH bars AS (SELECT * FROM ${five_minute_bars} JOIN instruments USING (symbol)),
matches AS (
    SELECT a.symbol AS sec1, b.symbol AS sec2, a.width_ms, 0 AS shift, moment, a.close AS p1,
           b.close AS p2
    FROM bars a JOIN bars b USING (moment)
    WHERE a.underlying != b.underlying
), partners AS (
    SELECT sec1, sec2, count(*) AS n_returns, corr(r1, r2) AS corr,
           regr_slope(r1, r2) AS hedge_ratio
    FROM ${pair_returns}
    GROUP BY ALL
    HAVING count(*) >= 10 AND min(r1) < max(r1) AND min(r2) < max(r2)
)
SELECT sec1 AS symbol,
       (row_number() OVER (PARTITION BY sec1
                           ORDER BY round(abs(corr), 9) DESC, sec2))::INT AS position,
       sec2 AS partner, n_returns, corr, hedge_ratio
FROM partners
QUALIFY position <= 5
