WITH used AS ${positive_ticks},
prices AS (SELECT symbol, trade_date, ms, last(price ORDER BY deal_id, price) AS later FROM used
           GROUP BY ALL),
trades AS (
    SELECT * REPLACE (ms + 1000 * horizon AS ms)
    FROM used, (VALUES (1), (10), (300)) AS horizons(horizon)
    WHERE volume > 0 AND direction IN ('B', 'S')
)
SELECT symbol, CASE WHEN volume < 10 THEN 'small'
                    WHEN volume < 100 THEN 'medium' ELSE 'large' END AS size_class,
       horizon, count(*) AS n_trades,
       sum(volume * if(direction = 'B', 1, -1) * 10000 * (later - price) / price)
           / sum(volume) AS mean_markout
FROM trades ASOF JOIN prices USING (symbol, trade_date, ms)
GROUP BY ALL
