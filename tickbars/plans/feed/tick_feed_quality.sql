WITH flagged AS (
    SELECT received_at::DATE AS received_date,
           row_number() OVER (PARTITION BY deal_id ORDER BY received_at) > 1 AS is_repeat,
           received_at > ts + INTERVAL 60 SECOND AS is_late,
           i.symbol IS NULL AS is_unlisted,
           t.trade_date > expiry_date AS is_expired,
           isfinite(price_step) AND price_step > 0 AND isfinite(price / price_step)
               AND abs(price / price_step - round(price / price_step)) > 0.001 AS is_off_step,
           NOT EXISTS (
               SELECT 1 FROM trading_sessions s
               WHERE s.trade_date = t.trade_date AND hhmm >= time_from AND hhmm < time_to
           ) AS is_off_session
    FROM (SELECT *, hour(ts) * 100 + minute(ts) AS hhmm FROM ${valid_ticks}) t
    LEFT JOIN instruments i ON i.symbol = t.symbol
)
SELECT received_date, n_rows, n_rows - count(is_repeat) AS n_invalid,
       count(*) FILTER (is_repeat) AS n_repeats, count(*) FILTER (is_late) AS n_late,
       count(*) FILTER (is_unlisted) AS n_unlisted, count(*) FILTER (is_expired) AS n_expired,
       count(*) FILTER (is_off_step) AS n_off_step,
       count(*) FILTER (is_off_session) AS n_off_session
FROM (SELECT received_at::DATE AS received_date, count(*) AS n_rows FROM ticks GROUP BY ALL)
LEFT JOIN flagged USING (received_date)
GROUP BY received_date, n_rows
