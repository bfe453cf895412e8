WITH decided AS (
    SELECT *, CASE WHEN signal = 'high' THEN -1 WHEN signal = 'low' THEN 1
                   WHEN z_score IS NULL OR abs(z_score) < 0.5 THEN 0 END AS target
    FROM ${calendar_spread_signals}
), positions AS (
    SELECT *, last_value(target IGNORE NULLS) OVER w AS held,
           lag(target, 1, 0 IGNORE NULLS) OVER w AS held_before,
           ln(ratio / lag(ratio) OVER w) AS move
    FROM decided
    WINDOW w AS (PARTITION BY sec1, sec2 ORDER BY moment)
)
SELECT sec1, sec2, count(*) FILTER (held != 0 AND held != held_before) AS n_trades,
       count(*) FILTER (held_before != 0) AS n_bars_held, 1e4 * sum(held_before * move) AS gain_bp,
       gain_bp / n_trades AS gain_bp_per_trade
FROM positions
GROUP BY sec1, sec2
HAVING n_trades > 0
