WITH used AS ${valid_ticks}, widths(width_ms) AS (VALUES (1000), (5000), (10000))
SELECT symbol, width_ms, shift::INT AS shift, strftime(start, '%Y%m%d%H%M%S%g')::BIGINT AS moment,
       close
FROM (
    SELECT *, trade_date + to_milliseconds(bar_ms + shift * width_ms) AS start
    FROM ${bars}, range(-5, 6) AS shifts(shift)
)
WHERE hour(start) BETWEEN 10 AND 17
