WITH used AS ${valid_ticks}, widths(width_ms) AS (VALUES (10000), (60000), (300000)),
bars AS ${bars},
own AS (SELECT symbol, width_ms, count(*) AS n_bars FROM bars GROUP BY ALL),
pairs AS (SELECT sec1, sec2, width_ms, count(*) AS n_shared FROM ${shared_bars} GROUP BY ALL)
SELECT sec1, sec2, (p.width_ms // 1000)::INT AS width, n_shared,
       n_shared / a.n_bars AS share1, n_shared / b.n_bars AS share2
FROM pairs p
JOIN own a ON a.symbol = sec1 AND a.width_ms = p.width_ms
JOIN own b ON b.symbol = sec2 AND b.width_ms = p.width_ms
