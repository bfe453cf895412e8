WITH bars AS (
    SELECT symbol, trade_date, minute, sum(volume) AS lots, min(price) AS low, max(price) AS high,
           last(price ORDER BY ts, deal_id) AS close
    FROM ${sound_deals}
    GROUP BY ALL
), moves AS (
    SELECT *, 1e4 * ln(positive / lag(positive) OVER w) AS r,
           1e4 * ln(lag(positive) OVER w / lag(positive, 2) OVER w) AS r_before
    FROM (SELECT *, if(close > 0, close, NULL) AS positive FROM bars)
    WINDOW w AS (PARTITION BY symbol, trade_date ORDER BY minute)
), days AS (
    SELECT symbol, trade_date, count(*) - 1 AS n_returns, sum(lots)::BIGINT AS volume,
           2 * sqrt(greatest(0, -avg(r * r_before))) AS spread, avg(abs(r) / lots) AS move,
           min(low) > 0 AND max(high) <= 1.25 * min(low) AS is_measurable
    FROM moves
    GROUP BY ALL
)
SELECT symbol, trade_date, n_returns, volume, if(is_measurable, spread, NULL) AS spread_bp,
       if(is_measurable, move, NULL) AS move_bp_per_lot
FROM days
WHERE n_returns >= 10
