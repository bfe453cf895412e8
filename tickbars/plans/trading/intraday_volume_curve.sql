WITH shares AS (
    SELECT symbol, trade_date, (hour(ts) * 100 + minute(ts) // 5 * 5)::INT AS slot,
           volume / sum(volume) OVER (PARTITION BY symbol, trade_date)
                  / count(DISTINCT trade_date) OVER (PARTITION BY symbol) AS share
    FROM ${timed_ticks}
    WHERE volume > 0 AND hour(ts) BETWEEN 10 AND 17
)
SELECT symbol, slot, count(DISTINCT trade_date) AS n_days, sum(share) AS mean_share,
       sum(sum(share)) OVER (PARTITION BY symbol ORDER BY slot) AS cumulative_share
FROM shares
GROUP BY symbol, slot
