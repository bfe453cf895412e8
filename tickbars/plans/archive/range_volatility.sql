WITH logs AS (
    SELECT symbol, trade_date, ln(high / open) AS up, ln(low / open) AS down, ln(close / open) AS c
    FROM ${newest_candles}
    WHERE ts IS NOT NULL AND isfinite(high) AND low > 0
      AND open BETWEEN low AND high AND close BETWEEN low AND high
)
SELECT symbol, trade_date, count(*) AS n_candles,
       sqrt(sum((up - down) ** 2) / ln(16)) AS parkinson,
       sqrt(sum((up - down) ** 2) / 2 - (ln(4) - 1) * sum(c ** 2)) AS garman_klass,
       sqrt(sum(up * (up - c) + down * (down - c))) AS rogers_satchell
FROM logs
GROUP BY ALL
