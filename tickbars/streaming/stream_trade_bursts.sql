WITH instants AS (
    SELECT symbol, moment, count(*) AS n, max(price) AS top, min(price) AS bottom,
           coalesce(epoch_ms(ts) - lag(epoch_ms(ts)) OVER (PARTITION BY symbol ORDER BY ts) > 2000,
                    true) AS starts
    FROM ${valid_ticks}
    WHERE received_at BETWEEN ts - INTERVAL 60 SECOND AND ts + INTERVAL 60 SECOND
    GROUP BY symbol, moment, ts
)
SELECT symbol, min(moment) AS first_moment, max(moment) AS last_moment, sum(n)::BIGINT AS n_ticks,
       max(top) AS high, min(bottom) AS low
FROM (SELECT *, sum(starts::INT) OVER (PARTITION BY symbol ORDER BY moment) AS burst FROM instants)
GROUP BY symbol, burst
HAVING sum(n) >= 5
