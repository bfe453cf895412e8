WITH prices AS (
    SELECT sector, symbol, trade_date, ms, last(price ORDER BY deal_id, price) AS close
    FROM ${positive_ticks} JOIN instruments USING (symbol)
    GROUP BY ALL
), steps AS (
    SELECT *, lag(ms) OVER w AS from_ms, ln(close / lag(close) OVER w) AS r
    FROM prices
    WINDOW w AS (PARTITION BY symbol, trade_date ORDER BY ms)
), intervals AS (SELECT *, sum(r * r) OVER (PARTITION BY symbol, trade_date) AS v FROM steps)
SELECT a.symbol AS sec1, b.symbol AS sec2, a.trade_date, fsum(a.r * b.r) AS covariance,
       fsum(a.r * b.r) / nullif(sqrt(max(a.v) * max(b.v)), 0) AS corr
FROM intervals a JOIN intervals b
  ON a.sector = b.sector AND a.trade_date = b.trade_date AND a.symbol < b.symbol
 AND a.from_ms < b.ms AND b.from_ms < a.ms
GROUP BY ALL
