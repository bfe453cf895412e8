WITH moves AS (
    SELECT symbol, sector, trade_date, bar_ms,
           10000 * ln(close / lag(close) OVER (PARTITION BY symbol, trade_date ORDER BY moment))
               AS step
    FROM ${minute_bars} JOIN instruments USING (symbol)
    WHERE sector IS NOT NULL
    QUALIFY step IS NOT NULL
), samples AS (
    SELECT m.symbol, m.trade_date < DATE '2019-12-16' AS trains, m.step AS y,
           coalesce(avg(e.step) FILTER (e.symbol = m.symbol), 0) AS u,
           coalesce(avg(e.step) FILTER (e.symbol != m.symbol), 0) AS v
    FROM moves m
    LEFT JOIN moves e ON e.sector = m.sector AND e.trade_date = m.trade_date
      AND e.bar_ms = m.bar_ms - 60000
    GROUP BY m.symbol, m.trade_date, m.bar_ms, m.step
), fits AS (
    SELECT symbol, count(*) AS n_train, sum(u * u) + 100 AS uu, sum(v * v) + 100 AS vv,
           sum(u * v) AS uv,
           (vv * sum(u * y) - uv * sum(v * y)) / (uu * vv - uv * uv) AS own_weight,
           (uu * sum(v * y) - uv * sum(u * y)) / (uu * vv - uv * uv) AS sector_weight
    FROM samples
    WHERE trains
    GROUP BY symbol
    HAVING count(*) >= 20
)
SELECT symbol, n_train, own_weight, sector_weight, count(*) FILTER (NOT trains) AS n_test,
       sqrt(avg(pow(y - own_weight * u - sector_weight * v, 2)) FILTER (NOT trains)) AS test_rmse,
       sqrt(avg(y * y) FILTER (NOT trains)) AS zero_rmse
FROM fits JOIN samples USING (symbol)
GROUP BY symbol, n_train, own_weight, sector_weight
