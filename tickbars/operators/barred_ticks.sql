-- Each row of "used" once per row of "widths", with the start of its bar.
SELECT *, ms // width_ms * width_ms AS bar_ms,
       strftime(trade_date + to_milliseconds(bar_ms), '%Y%m%d%H%M%S%g')::BIGINT AS bar
FROM used, widths
