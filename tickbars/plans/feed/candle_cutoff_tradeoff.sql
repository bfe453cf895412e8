WITH marked AS (
    SELECT *, received_at < date_trunc('minute', ts) + to_seconds(60 + grace_s) AS on_time
    FROM ${valid_ticks}, (VALUES (0), (1), (10), (60), (600), (3600)) AS graces(grace_s)
), candles AS (
    SELECT symbol, grace_s, count(*) AS n_all, count_if(NOT on_time) AS n_late,
           list(price ORDER BY ts, deal_id, price) AS final,
           list(price ORDER BY ts, deal_id, price) FILTER (on_time) AS live
    FROM marked
    GROUP BY symbol, grace_s, date_trunc('minute', ts)
)
SELECT symbol, grace_s, sum(n_all)::BIGINT AS n_ticks, sum(n_late)::BIGINT AS n_late_ticks,
       count(*) AS n_candles, count(*) FILTER (live IS NULL) AS n_missing,
       count(*) FILTER (live[1] != final[1] OR live[-1] != final[-1]
                        OR list_max(live) != list_max(final)
                        OR list_min(live) != list_min(final)) AS n_wrong
FROM candles
GROUP BY ALL
