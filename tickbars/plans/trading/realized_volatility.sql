WITH used AS ${positive_ticks}, widths(width_ms) AS (VALUES (10000), (60000), (300000)),
returns AS (
    SELECT *, ln(close / lag(close) OVER w) AS r,
           ln(lag(close) OVER w / lag(close, 2) OVER w) AS r_before
    FROM ${bars}
    WINDOW w AS (PARTITION BY symbol, width_ms, trade_date ORDER BY moment)
)
SELECT symbol, trade_date, (width_ms // 1000)::INT AS width, count(*) AS n_returns,
       sqrt(sum(r * r)) AS volatility,
       sqrt(pi() / 2 * sum(abs(r) * abs(r_before))) AS bipower_volatility
FROM returns
WHERE r IS NOT NULL
GROUP BY ALL
