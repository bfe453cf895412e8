WITH days AS (
    SELECT underlying, symbol, expiry_date, trade_date,
           last(price ORDER BY ts, deal_id, price) AS close, sum(volume) AS lots
    FROM ${positive_ticks} JOIN instruments USING (symbol)
    WHERE volume > 0 AND expiry_date IS NOT NULL
    GROUP BY ALL
), leaders AS (
    SELECT * FROM days
    QUALIFY row_number() OVER (PARTITION BY underlying, trade_date
                               ORDER BY lots DESC, expiry_date, symbol) = 1
), chained AS (
    SELECT *, coalesce(symbol != lag(symbol) OVER w, false) AS rolled,
           lag(trade_date) OVER w AS date_before, lag(close) OVER w AS close_before
    FROM leaders
    WINDOW w AS (PARTITION BY underlying ORDER BY trade_date)
)
SELECT c.underlying, c.trade_date, c.symbol, c.close, rolled,
       c.close * coalesce(product(if(rolled, d.close / close_before, 1)) OVER (
           PARTITION BY c.underlying ORDER BY c.trade_date
           ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING
       ), 1) AS adjusted_close
FROM chained c LEFT JOIN days d ON d.symbol = c.symbol AND d.trade_date = date_before
