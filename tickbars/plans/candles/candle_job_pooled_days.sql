WITH slots AS (
    SELECT symbol, ms // 300000 * 300000 AS slot_ms, min(trade_date) AS first_date,
           first(price ORDER BY ts, deal_id, price) AS open, max(price) AS high, min(price) AS low,
           last(price ORDER BY ts, deal_id, price) AS close
    FROM ${line_ticks}
    WHERE year(ts) BETWEEN 1900 AND 2019 AND hour(ts) BETWEEN 10 AND 17
    GROUP BY ALL
)
SELECT symbol, strftime(first_date + to_milliseconds(slot_ms), '%Y%m%d%H%M%S%g')::BIGINT AS moment,
       round(COLUMNS('^(open|high|low|close)$')::VARCHAR::DECIMAL(38, 20), 1)::DOUBLE
FROM slots
