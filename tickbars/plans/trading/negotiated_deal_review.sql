WITH deals AS (
    SELECT * FROM ${valid_ticks}
    QUALIFY row_number() OVER (
        PARTITION BY deal_id
        ORDER BY received_at DESC, moment DESC, price DESC, symbol DESC, trade_system DESC
    ) = 1
), markets AS (
    SELECT own.deal_id, own.symbol, own.moment, own.price, count(other.price) AS n_market,
           list_sort(list(other.price)) AS prices
    FROM (FROM deals WHERE trade_system = 'N') own
    LEFT JOIN (FROM deals WHERE trade_system = 'F') other
           ON other.symbol = own.symbol
          AND other.ts BETWEEN own.ts - INTERVAL 5 MINUTE AND own.ts + INTERVAL 5 MINUTE
    GROUP BY own.deal_id, own.symbol, own.moment, own.price
)
SELECT deal_id, symbol, moment, price, n_market, prices[(5 * n_market + 99) // 100] AS band_low,
       prices[(95 * n_market + 99) // 100] AS band_high,
       CASE WHEN n_market = 0 THEN 'unchecked' WHEN price < band_low THEN 'below'
            WHEN price > band_high THEN 'above' ELSE 'inside' END AS verdict
FROM markets
