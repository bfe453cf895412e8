WITH used AS (SELECT * FROM ${valid_ticks}
              WHERE received_at < date_trunc('minute', ts) + INTERVAL 2 MINUTE),
widths(width_ms) AS (VALUES (60000))
SELECT symbol, moment, open, high, low, close, n_ticks FROM ${bars}
