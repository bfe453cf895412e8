WITH used AS (
    SELECT *, ms // 60000 >= time_to // 100 * 60 + time_to % 100 - 15 AS is_closing
    FROM ${sound_deals}
    JOIN trading_sessions USING (trade_date)
    WHERE hour(ts) * 100 + minute(ts) BETWEEN time_from AND time_to - 1
)
SELECT session_id, symbol, trade_date, session_name,
       coalesce(sum(price * volume) FILTER (is_closing) / sum(volume) FILTER (is_closing),
                last(price ORDER BY ts, deal_id, price)) AS settlement,
       if(bool_or(is_closing), 'closing_vwap', 'last_price') AS method,
       sum(if(is_closing, volume, 0))::BIGINT AS closing_volume,
       last(price ORDER BY ts, deal_id, price) AS last_price
FROM used
GROUP BY session_id, symbol, trade_date, session_name
