WITH bars AS (SELECT * FROM ${five_minute_bars} JOIN instruments USING (symbol)
              WHERE sector IS NOT NULL),
members AS (SELECT sector, symbol, first(close ORDER BY moment) AS base FROM bars GROUP BY ALL),
grid AS (
    SELECT * FROM (SELECT sector, moment, count(*) AS n_traded FROM bars GROUP BY ALL)
    JOIN members USING (sector)
)
SELECT g.sector, g.moment, n_traded, 100 * exp(avg(ln(coalesce(close / base, 1)))) AS index_level
FROM grid g ASOF LEFT JOIN bars b ON g.symbol = b.symbol AND g.moment >= b.moment
GROUP BY ALL
