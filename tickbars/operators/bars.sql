-- The candles of "used" at each of the "widths".
SELECT symbol, width_ms::BIGINT AS width_ms, trade_date, bar_ms, bar AS moment,
       first(price ORDER BY ts, deal_id, price) AS open, max(price) AS high, min(price) AS low,
       last(price ORDER BY ts, deal_id, price) AS close, count(*) AS n_ticks
FROM ${barred_ticks}
GROUP BY ALL
