WITH used AS ${valid_ticks}, widths(width_ms) AS (VALUES (300000)), bars AS ${bars},
grid AS (
    SELECT symbol, strftime(trade_date + to_minutes(minute), '%Y%m%d%H%M%S%g')::BIGINT AS moment
    FROM (SELECT symbol, max(trade_date) AS last_date FROM used GROUP BY ALL),
         (SELECT DISTINCT trade_date FROM used), range(600, 1080, 5) AS minutes(minute)
    WHERE trade_date <= last_date
), latest AS (
    SELECT g.symbol, g.moment, open, high, low, close, g.moment != b.moment AS filled
    FROM grid g ASOF JOIN bars b ON g.symbol = b.symbol AND g.moment >= b.moment
)
SELECT symbol, moment, if(filled, close, open) AS open, if(filled, close, high) AS high,
       if(filled, close, low) AS low, close, filled
FROM latest
