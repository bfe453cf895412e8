WITH compared AS (
    SELECT *, [open_price, high_price, low_price, close_price] AS prices,
           lag(prices) OVER (PARTITION BY symbol, moment ORDER BY run_id) AS replaced
    FROM (SELECT DISTINCT * FROM candle_archive)
)
SELECT run_id, symbol, count(*) AS n_compared,
       count(*) FILTER (prices IS DISTINCT FROM replaced) AS n_changed,
       min(moment) FILTER (prices IS DISTINCT FROM replaced) AS first_changed_moment,
       max(abs(prices[4] - replaced[4]))
           FILTER (isfinite(prices[4]) AND isfinite(replaced[4])) AS max_close_diff
FROM compared
WHERE replaced IS NOT NULL
GROUP BY ALL
