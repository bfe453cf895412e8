WITH used AS (
    SELECT session_id, symbol, ms, start_ms, end_ms
    FROM ${timed_ticks}
    JOIN (
        SELECT *, (time_from // 100 * 60 + time_from % 100) * 60000 AS start_ms,
               (time_to // 100 * 60 + time_to % 100) * 60000 AS end_ms
        FROM trading_sessions
    ) USING (trade_date)
    WHERE ms >= start_ms AND ms < end_ms
), gaps AS (
    SELECT session_id, symbol, mark AS from_ms,
           lead(mark) OVER (PARTITION BY session_id, symbol ORDER BY mark) AS to_ms
    FROM (SELECT DISTINCT session_id, symbol, unnest([start_ms, ms, end_ms]) AS mark FROM used)
    QUALIFY to_ms - from_ms > 600000
)
SELECT g.*, count(*) FILTER (ms > from_ms AND ms < to_ms) AS other_ticks
FROM gaps g JOIN used USING (session_id)
GROUP BY g.session_id, g.symbol, from_ms, to_ms
