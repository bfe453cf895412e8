WITH bars AS ${five_minute_bars}, matches AS ${shared_bars},
ranked AS (
    SELECT *,
           rank() OVER (PARTITION BY sec1, sec2 ORDER BY r1)
               + (count(*) OVER (PARTITION BY sec1, sec2, r1) - 1) / 2 AS k1,
           rank() OVER (PARTITION BY sec1, sec2 ORDER BY r2)
               + (count(*) OVER (PARTITION BY sec1, sec2, r2) - 1) / 2 AS k2
    FROM ${pair_returns}
)
SELECT sec1, sec2, count(*) AS n_returns, corr(r1, r2) AS corr, corr(k1, k2) AS rank_corr
FROM ranked
GROUP BY ALL
HAVING min(r1) < max(r1) AND min(r2) < max(r2)
