WITH matches AS ${sector_matches},
fits AS (
    SELECT sec1, sec2, count(*) AS n_bars,
           regr_slope(ln(p1), ln(p2)) AS hedge_ratio, regr_intercept(ln(p1), ln(p2)) AS intercept
    FROM matches
    GROUP BY ALL
    HAVING count(*) >= 10 AND min(p1) < max(p1) AND min(p2) < max(p2)
), residuals AS (
    SELECT *, ln(p1) - intercept - hedge_ratio * ln(p2) AS e,
           lag(e) OVER (PARTITION BY sec1, sec2 ORDER BY moment) AS e_before
    FROM matches JOIN fits USING (sec1, sec2)
), slopes AS (
    SELECT sec1, sec2, n_bars, hedge_ratio, intercept,
           if(sqrt(avg(e * e)) < 1e-7, NULL,
              sum((e - e_before) * e_before) / sum(e_before * e_before)) AS reversion
    FROM residuals
    GROUP BY ALL
)
SELECT *, CASE WHEN reversion > -1 AND reversion < 0
               THEN -ln(2) / ln(1 + reversion) END AS half_life
FROM slopes
