WITH closes AS (
    SELECT underlying, trade_date, symbol, (expiry_date - trade_date)::INT AS days_to_expiry,
           last(price ORDER BY ts, deal_id, price) AS close
    FROM ${positive_ticks} JOIN instruments USING (symbol)
    WHERE expiry_date >= trade_date
    GROUP BY ALL
)
SELECT underlying, trade_date, (row_number() OVER w)::INT AS position, symbol, days_to_expiry,
       close, 365 * ln(close / lag(close) OVER w)
                  / nullif(days_to_expiry - lag(days_to_expiry) OVER w, 0) AS carry
FROM closes
WINDOW w AS (PARTITION BY underlying, trade_date ORDER BY days_to_expiry, symbol)
