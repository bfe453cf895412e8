WITH used AS (SELECT * FROM ${valid_ticks} UNION ALL BY NAME SELECT * FROM ${line_ticks}),
widths(width_ms) AS (VALUES (300000))
SELECT symbol, bar AS moment,
       first(price ORDER BY ts, deal_id, price) AS open, max(price) AS high, min(price) AS low,
       last(price ORDER BY ts, deal_id, price) AS close,
       min(t.moment) AS open_moment, first(deal_id ORDER BY ts, deal_id) AS open_deal_id,
       max(t.moment) AS close_moment, last(deal_id ORDER BY ts, deal_id) AS close_deal_id,
       count(*) AS n_ticks
FROM ${barred_ticks} t
GROUP BY symbol, bar
