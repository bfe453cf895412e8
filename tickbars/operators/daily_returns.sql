-- Each archived symbol's return from one day with candles to the next.
SELECT *, (close - lag(close) OVER w) / lag(close) OVER w AS day_return
FROM (SELECT symbol, trade_date, last(close ORDER BY moment) AS close FROM ${current_closes}
      GROUP BY ALL)
WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
QUALIFY day_return IS NOT NULL
