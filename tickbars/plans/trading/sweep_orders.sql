WITH fills AS (
    SELECT symbol, moment, deal_id, price, direction, volume AS lots,
           if(direction = 'B', price, -price) AS cost
    FROM ${latest_deals}
    WHERE price > 0 AND volume > 0 AND direction IN ('B', 'S')
)
SELECT symbol, moment, direction, count(*) AS n_fills, count(DISTINCT price) AS n_levels,
       sum(lots)::BIGINT AS volume, arg_min(price, cost) AS best_price,
       arg_max(price, cost) AS worst_price, sum(price * lots) / sum(lots) AS vwap,
       1e4 * abs(vwap / best_price - 1) AS slippage_bp
FROM fills
GROUP BY symbol, moment, direction
HAVING n_levels >= 2
