WITH used AS ${positive_ticks},
widths(width_ms) AS (VALUES (1000), (5000), (10000), (30000), (300000), (1800000)),
bars AS ${bars}, matches AS ${shared_bars}
SELECT (width_ms // 1000)::INT AS width,
       CASE WHEN a.underlying = b.underlying THEN 'underlying'
            WHEN a.sector = b.sector THEN 'sector' ELSE 'other' END AS relation,
       count(*) AS n_pairs, avg(corr) AS mean_corr, median(corr) AS median_corr
FROM ${pair_correlations}
LEFT JOIN instruments a ON a.symbol = sec1
LEFT JOIN instruments b ON b.symbol = sec2
WHERE n_returns >= 10 AND corr IS NOT NULL
GROUP BY ALL
