WITH used AS (SELECT DISTINCT * EXCLUDE (received_at) FROM ${valid_ticks} WHERE volume > 0),
widths(width_ms) AS (VALUES (60000), (300000), (3600000))
SELECT symbol, width_ms::BIGINT AS width_ms, bar AS moment,
       first(price ORDER BY ts, deal_id, price) AS open, max(price) AS high, min(price) AS low,
       last(price ORDER BY ts, deal_id, price) AS close,
       count(*) AS n_ticks, sum(volume)::BIGINT AS volume,
       sum(price * volume) / sum(volume) AS vwap,
       sum(if(direction = 'B', volume, 0))::BIGINT AS buy_volume,
       sum(if(direction = 'S', volume, 0))::BIGINT AS sell_volume
FROM ${barred_ticks}
GROUP BY symbol, width_ms, bar
