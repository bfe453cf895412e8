-- Each of the "bars" with the same-day bars of later symbols that lie one of the "shifts" earlier.
SELECT a.symbol AS sec1, b.symbol AS sec2, a.width_ms, shift::INT AS shift, a.trade_date, a.moment,
       a.close AS p1, b.close AS p2, a.bar_ms // 3600000 BETWEEN 10 AND 17 AS in_main_session
FROM bars a
JOIN (SELECT *, bar_ms + shift * width_ms AS moved_ms FROM bars, shifts) b
  ON a.width_ms = b.width_ms AND a.trade_date = b.trade_date AND a.bar_ms = b.moved_ms
 AND a.symbol < b.symbol
