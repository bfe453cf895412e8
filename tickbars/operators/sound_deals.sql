-- The latest deals that have a volume, without those priced far from the nearest minute closes.
WITH deals AS (
    SELECT *, date_trunc('minute', ts) AS minute FROM ${latest_deals} WHERE volume > 0
), closes AS (
    SELECT symbol, minute, last(price ORDER BY ts, deal_id) AS close,
           row_number() OVER (PARTITION BY symbol ORDER BY minute) AS place
    FROM deals
    GROUP BY symbol, minute
), neighbours AS (
    SELECT a.symbol, a.minute, b.close,
           quantile_disc(b.close, 0.5) OVER (PARTITION BY a.symbol, a.minute) AS level
    FROM closes a
    JOIN closes b ON a.symbol = b.symbol AND b.place BETWEEN a.place - 5 AND a.place + 5
), levels AS (
    SELECT symbol, minute, level, quantile_disc(abs(close - level), 0.5) AS deviation
    FROM neighbours
    GROUP BY ALL
)
SELECT deals.* FROM deals JOIN levels USING (symbol, minute)
WHERE level <= 0 OR price BETWEEN level / 3 AND level * 3 OR abs(price - level) <= 6 * deviation
