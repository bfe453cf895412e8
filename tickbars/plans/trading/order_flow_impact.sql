WITH bars AS (
    SELECT symbol, trade_date, ms // 60000 AS slot,
           last(price ORDER BY ts, deal_id, price) AS close,
           sum(if(volume > 0, volume, 0)
               * CASE direction WHEN 'B' THEN 1 WHEN 'S' THEN -1 ELSE 0 END) AS flow
    FROM ${positive_ticks}
    GROUP BY ALL
), moves AS (
    SELECT *, 10000 * (close - lag(close) OVER w) / lag(close) OVER w AS step
    FROM bars
    WINDOW w AS (PARTITION BY symbol, trade_date ORDER BY slot)
)
SELECT symbol, count(*) AS n_bars, regr_slope(step, flow) AS impact,
       if(min(step) < max(step), corr(step, flow), NULL) AS corr
FROM moves
WHERE step IS NOT NULL
GROUP BY ALL
HAVING count(*) >= 10 AND min(flow) < max(flow)
