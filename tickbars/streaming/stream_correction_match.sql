SELECT correction_id, c.deal_id, kind,
       count(t.deal_id) OVER (PARTITION BY correction_id) AS n_matches,
       symbol, moment, price
FROM (SELECT DISTINCT correction_id, deal_id, kind, issued_at FROM tick_corrections) c
LEFT JOIN ${valid_ticks} t
  ON t.deal_id = c.deal_id
 AND received_at BETWEEN issued_at - INTERVAL 24 HOUR AND issued_at + INTERVAL 1 HOUR
QUALIFY row_number() OVER (PARTITION BY correction_id
                           ORDER BY received_at DESC, moment DESC, price DESC, symbol DESC) = 1
