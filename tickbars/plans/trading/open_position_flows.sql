WITH bars AS (
    SELECT symbol, trade_date, ms // 300000 AS bar,
           last(price ORDER BY ts, deal_id, price) AS close,
           last(open_pos ORDER BY ts, deal_id, open_pos) FILTER (open_pos IS NOT NULL) AS held
    FROM ${valid_ticks}
    GROUP BY ALL
    HAVING held IS NOT NULL
), changes AS (
    SELECT *, close - lag(close) OVER w AS rise, held - lag(held) OVER w AS opened
    FROM bars
    WINDOW w AS (PARTITION BY symbol, trade_date ORDER BY bar)
)
SELECT symbol, trade_date,
       CASE WHEN rise > 0 AND opened > 0 THEN 'new_longs'
            WHEN rise < 0 AND opened > 0 THEN 'new_shorts'
            WHEN rise > 0 THEN 'short_covering' ELSE 'long_liquidation' END AS flow,
       count(*) AS n_bars, sum(abs(opened))::BIGINT AS lots
FROM changes
WHERE rise != 0 AND opened != 0
GROUP BY ALL
