SELECT trade_date, if(day_return > 0, 'up', 'down') AS side,
       (row_number() OVER (PARTITION BY trade_date, side
                           ORDER BY abs(day_return) DESC, symbol))::INT AS position,
       symbol, close, day_return
FROM ${daily_returns}
WHERE day_return != 0
QUALIFY position <= 10
