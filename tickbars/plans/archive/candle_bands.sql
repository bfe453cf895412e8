SELECT symbol, moment, close,
       if(count(*) OVER latest = 20, avg(close) OVER latest, NULL) AS mean_20,
       mean_20 + 2 * stddev_pop(close) OVER latest AS upper_band,
       mean_20 - 2 * stddev_pop(close) OVER latest AS lower_band,
       CASE WHEN count(*) OVER earlier < 20 THEN 0
            WHEN close > max(close) OVER earlier THEN 1
            WHEN close < min(close) OVER earlier THEN -1 ELSE 0 END AS breakout
FROM ${current_closes}
WINDOW latest AS (PARTITION BY symbol ORDER BY moment ROWS 19 PRECEDING),
       earlier AS (PARTITION BY symbol ORDER BY moment ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
