-- The "bars" that two symbols both have.
SELECT a.symbol AS sec1, b.symbol AS sec2, a.width_ms, 0 AS shift, a.trade_date, a.moment,
       a.close AS p1, b.close AS p2
FROM bars a JOIN bars b ON a.width_ms = b.width_ms AND a.moment = b.moment AND a.symbol < b.symbol
