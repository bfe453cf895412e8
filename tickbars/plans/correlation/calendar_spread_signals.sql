WITH bars AS ${five_minute_bars},
ratios AS (
    SELECT sec1, sec2, moment, p1 / p2 AS ratio
    FROM ${shared_bars}
    JOIN instruments a ON a.symbol = sec1
    JOIN instruments b ON b.symbol = sec2 AND a.underlying = b.underlying
)
SELECT *, if(count(*) OVER w = 20 AND stddev_samp(ratio) OVER w >= 1e-7 * avg(ratio) OVER w,
             (ratio - avg(ratio) OVER w) / stddev_samp(ratio) OVER w, NULL) AS z_score,
       CASE WHEN z_score > 2 THEN 'high' WHEN z_score < -2 THEN 'low' ELSE 'none' END AS signal
FROM ratios
WINDOW w AS (PARTITION BY sec1, sec2 ORDER BY moment ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
