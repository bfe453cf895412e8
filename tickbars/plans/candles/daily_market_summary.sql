WITH days AS (
    SELECT symbol, trade_date,
           first(price ORDER BY ts, deal_id, price) AS open, max(price) AS high, min(price) AS low,
           last(price ORDER BY ts, deal_id, price) AS close,
           coalesce(sum(volume) FILTER (volume > 0), 0)::BIGINT AS lots,
           coalesce(sum(price * volume) FILTER (volume > 0), 0) AS worth,
           last(open_pos ORDER BY ts, deal_id, open_pos) FILTER (open_pos IS NOT NULL) AS positions
    FROM (SELECT DISTINCT * EXCLUDE (received_at) FROM ${positive_ticks})
    GROUP BY ALL
)
SELECT symbol, trade_date, open, high, low, close,
       (close - lag(close) OVER w) / lag(close) OVER w AS day_return,
       (open - lag(close) OVER w) / lag(close) OVER w AS overnight_gap,
       lots AS volume, worth * lot_size AS turnover, positions AS open_pos
FROM days LEFT JOIN instruments USING (symbol)
WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
