WITH used AS (
    SELECT * FROM ${valid_ticks}
    WHERE hour(ts) BETWEEN 10 AND 19
      AND received_at < time_bucket(INTERVAL 30 SECOND, ts) + INTERVAL 90 SECOND
), widths(width_ms) AS (VALUES (30000)), bars AS ${bars}, matches AS ${shared_bars}
SELECT sec1, sec2, n_returns, corr FROM ${pair_correlations} WHERE corr IS NOT NULL
