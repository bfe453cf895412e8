WITH RECURSIVE links AS MATERIALIZED (
    SELECT unnest([sec1, sec2]) AS a, unnest([sec2, sec1]) AS b
    FROM ${five_minute_correlations}
    WHERE n_returns >= 30 AND corr >= 0.7
), reach(symbol, other) AS (
    SELECT symbol, symbol FROM ${positive_ticks}
    UNION
    SELECT symbol, b FROM reach JOIN links ON other = a
)
SELECT symbol, min(other) AS cluster, count(*) AS cluster_size,
       (SELECT count(*) FROM links WHERE a = symbol) AS n_links
FROM reach
GROUP BY symbol
