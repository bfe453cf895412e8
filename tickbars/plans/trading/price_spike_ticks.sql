SELECT symbol, moment, deal_id, price,
       (near[(len(near) + 1) // 2] + near[len(near) // 2 + 1]) / 2 AS local_median
FROM (
    SELECT *, list_sort(list(price) OVER (
                  PARTITION BY symbol, trade_date ORDER BY moment, deal_id, price
                  ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING EXCLUDE CURRENT ROW
              )) AS near
    FROM (SELECT DISTINCT symbol, trade_date, moment, deal_id, price FROM ${valid_ticks})
)
WHERE len(near) >= 4 AND local_median > 0
  AND abs(price - local_median) > 0.02::DOUBLE * local_median
