WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY symbol, trade_date ORDER BY moment) AS place
    FROM ${current_closes}
), squares AS (
    SELECT a.symbol, span, count(*) AS n_returns, avg(ln(b.close / a.close) ** 2) AS mean_square
    FROM numbered a, (VALUES (1), (2), (4), (8)) AS spans(span), numbered b
    WHERE b.symbol = a.symbol AND b.trade_date = a.trade_date AND b.place = a.place + span
    GROUP BY ALL
)
SELECT symbol, many.span, many.n_returns,
       many.mean_square / nullif(many.span * one.mean_square, 0) AS ratio,
       (ratio - 1) * sqrt(1.5 * many.span * many.n_returns / (2 * many.span - 1) / (many.span - 1))
           AS z_score
FROM squares many JOIN squares one USING (symbol)
WHERE many.span > 1 AND one.span = 1
