-- Rebuild each candle at every time at which one of its ticks or their notices came.
WITH used AS (
    SELECT *, moment - moment % 10000000 % 500000 AS bar FROM ${valid_ticks}
), notices AS (
    SELECT * FROM tick_corrections WHERE kind IN ('cancel', 'amend')
), times AS (
    SELECT symbol, bar, received_at AS known_from FROM used
    UNION
    SELECT symbol, bar, issued_at FROM used JOIN notices USING (deal_id)
), known AS (
    SELECT symbol, bar, known_from, moment, used.deal_id, price,
           arg_max({'kind': kind, 'price': new_price}, correction_id) AS notice
    FROM times JOIN used USING (symbol, bar)
    LEFT JOIN notices ON notices.deal_id = used.deal_id AND issued_at <= known_from
    WHERE received_at <= known_from
    GROUP BY ALL
), candles AS (
    SELECT symbol, bar, known_from,
           {'open': first(standing ORDER BY moment, deal_id, standing), 'high': max(standing),
            'low': min(standing),
            'close': last(standing ORDER BY moment, deal_id, standing)} AS prices
    FROM (SELECT *, if(isfinite(notice.price), notice.price, price) AS standing FROM known
          WHERE notice.kind IS DISTINCT FROM 'cancel')
    GROUP BY symbol, bar, known_from
), changes AS (
    SELECT * FROM times LEFT JOIN candles USING (symbol, bar, known_from)
    QUALIFY prices IS DISTINCT FROM lag(prices) OVER (PARTITION BY symbol, bar ORDER BY known_from)
)
SELECT symbol, bar AS moment, known_from,
       lead(known_from) OVER (PARTITION BY symbol, bar ORDER BY known_from) AS known_to,
       prices.open, prices.high, prices.low, prices.close
FROM changes
QUALIFY prices IS NOT NULL
