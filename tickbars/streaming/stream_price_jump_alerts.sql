WITH fresh AS (
    SELECT * FROM ${positive_ticks}
    QUALIFY coalesce([moment, deal_id] > max([moment, deal_id]) OVER (
        PARTITION BY symbol ORDER BY received_at, moment, deal_id, price
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), true)
)
SELECT symbol, moment, deal_id, price,
       lag(price) OVER (PARTITION BY symbol ORDER BY moment, deal_id) AS previous_price,
       (price - previous_price) / previous_price AS move
FROM fresh
QUALIFY abs(move) > 0.01
