WITH levels AS (
    SELECT symbol, trade_date, price, sum(volume) AS lots,
           sum(sum(volume)) OVER (PARTITION BY symbol, trade_date ORDER BY price) AS below,
           sum(sum(volume)) OVER (PARTITION BY symbol, trade_date) AS total
    FROM ${timed_ticks}
    WHERE isfinite(price) AND volume > 0
    GROUP BY symbol, trade_date, price
)
SELECT symbol, trade_date, count(*) AS n_levels, sum(lots)::BIGINT AS volume,
       first(price ORDER BY lots DESC, price) AS peak_price,
       min(price) FILTER (100 * below >= 15 * total) AS band_low,
       min(price) FILTER (100 * below >= 50 * total) AS median_price,
       min(price) FILTER (100 * below >= 85 * total) AS band_high
FROM levels
GROUP BY ALL
