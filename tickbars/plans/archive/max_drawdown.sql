WITH falls AS (
    SELECT *, max(close) OVER (PARTITION BY symbol ORDER BY moment) AS peak,
           (peak - close) / peak AS depth
    FROM ${current_closes}
), worst AS (
    SELECT * FROM falls
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY depth DESC, moment) = 1
)
SELECT symbol, w.depth AS max_drawdown,
       min(f.moment) FILTER (w.depth > 0 AND f.close = w.peak) AS peak_moment,
       min(w.moment) FILTER (w.depth > 0) AS trough_moment,
       min(f.moment) FILTER (w.depth > 0 AND f.close >= w.peak
                             AND f.moment > w.moment) AS recovery_moment
FROM worst w JOIN falls f USING (symbol)
GROUP BY ALL
