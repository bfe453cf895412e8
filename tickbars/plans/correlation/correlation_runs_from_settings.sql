WITH runs AS (
    SELECT * REPLACE (coalesce(widths, [1, 5, 10]) AS widths,
                      coalesce(shifts, [0, 1, 2, 3, 4, 5]) AS shifts)
    FROM correlation_settings
), grid AS MATERIALIZED (
    SELECT DISTINCT run_name, width * 1000::BIGINT AS width_ms, step * sign AS shift
    FROM runs, unnest(widths) AS w(width), unnest(shifts) AS s(step),
         (VALUES (1), (-1)) AS signs(sign)
    WHERE list_count(widths || shifts) = len(widths || shifts) AND list_min(widths) > 0
), used AS ${valid_ticks},
selected AS MATERIALIZED (
    SELECT run_name, symbol FROM runs, (SELECT DISTINCT symbol FROM used)
    WHERE securities IS NULL OR try(regexp_matches(symbol, '^(?:' || securities || ')'))
), widths AS (SELECT DISTINCT width_ms FROM grid),
bars AS (SELECT * FROM ${bars} JOIN selected USING (symbol) JOIN grid USING (run_name, width_ms)),
lagged AS (
    SELECT a.run_name, a.symbol AS sec1, b.symbol AS sec2, a.width_ms, a.shift,
           a.close AS p1, b.close AS p2, lag(a.close) OVER w AS q1, lag(b.close) OVER w AS q2
    FROM bars a
    JOIN bars b ON a.run_name = b.run_name AND a.width_ms = b.width_ms AND a.shift = b.shift
               AND a.trade_date = b.trade_date AND a.bar_ms = b.bar_ms + b.shift * b.width_ms
               AND a.symbol < b.symbol
    JOIN runs r ON r.run_name = a.run_name
    WHERE a.moment // 1000000000 BETWEEN coalesce(date_from, 0) AND coalesce(date_to, 100000000) - 1
      AND a.moment // 100000 % 10000
          BETWEEN coalesce(time_from, 1000) AND coalesce(time_to, 1800) - 1
    WINDOW w AS (PARTITION BY a.run_name, a.symbol, b.symbol, a.width_ms, a.shift ORDER BY a.moment)
)
SELECT run_name, sec1, sec2, (width_ms // 1000)::INT AS width, shift, count(*) AS n_returns,
       corr(r1, r2) AS corr
FROM (SELECT *, (p1 - q1) / q1 AS r1, (p2 - q2) / q2 AS r2 FROM lagged WHERE q1 != 0 AND q2 != 0)
GROUP BY ALL
HAVING min(r1) < max(r1) AND min(r2) < max(r2)
