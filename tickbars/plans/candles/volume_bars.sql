WITH numbered AS (
    SELECT *, (sum(volume) OVER (PARTITION BY symbol ORDER BY moment, deal_id, price, volume)
               - volume) // 500 AS bar_no
    FROM (SELECT DISTINCT symbol, moment, deal_id, price, volume FROM ${valid_ticks}
          WHERE volume > 0)
)
SELECT symbol, bar_no::BIGINT AS bar_no, min(moment) AS first_moment, max(moment) AS last_moment,
       first(price ORDER BY moment, deal_id, price) AS open, max(price) AS high, min(price) AS low,
       last(price ORDER BY moment, deal_id, price) AS close, sum(volume)::BIGINT AS volume
FROM numbered
GROUP BY symbol, bar_no
