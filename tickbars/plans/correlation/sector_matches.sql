-- The shared five-minute bars of listed symbols in the same sector.
WITH bars AS ${five_minute_bars}
SELECT m.* FROM ${shared_bars} m
JOIN instruments a ON a.symbol = sec1
JOIN instruments b ON b.symbol = sec2 AND a.sector = b.sector
