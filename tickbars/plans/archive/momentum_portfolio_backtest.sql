WITH closes AS (
    SELECT symbol, trade_date, last(close ORDER BY moment) AS close,
           dense_rank() OVER (ORDER BY trade_date) AS day
    FROM ${current_closes}
    GROUP BY symbol, trade_date
), members AS (
    SELECT today.symbol, today.trade_date, today.day,
           (next.close - today.close) / today.close AS gain,
           1 + 5 * (row_number() OVER (PARTITION BY today.day
                                       ORDER BY today.close / earlier.close, today.symbol) - 1)
               // count(*) OVER (PARTITION BY today.day) AS quintile
    FROM closes today
    ASOF JOIN closes earlier ON earlier.symbol = today.symbol AND earlier.day <= today.day - 5
    ASOF JOIN closes next ON next.symbol = today.symbol AND next.day <= today.day + 1
    WHERE today.day < (SELECT max(day) FROM closes)
), portfolios AS (
    SELECT a.trade_date, a.quintile::INTEGER AS quintile, count(*) AS n_symbols,
           avg(a.gain) AS next_return, 1 - count(b.symbol) / count(*) AS turnover
    FROM members a
    LEFT JOIN members b ON b.symbol = a.symbol AND b.day = a.day - 1 AND b.quintile = a.quintile
    GROUP BY a.trade_date, a.quintile
)
SELECT *, product(1 + next_return) OVER (PARTITION BY quintile ORDER BY trade_date) AS wealth
FROM portfolios
