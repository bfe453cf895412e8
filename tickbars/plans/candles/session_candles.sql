SELECT session_id, symbol, trade_date, session_name,
       first(price ORDER BY ts, deal_id, price) AS open, max(price) AS high, min(price) AS low,
       last(price ORDER BY ts, deal_id, price) AS close, count(*) AS n_ticks
FROM ${valid_ticks} JOIN trading_sessions USING (trade_date)
WHERE hour(ts) * 100 + minute(ts) BETWEEN time_from AND time_to - 1
GROUP BY ALL
