WITH days AS (
    SELECT symbol, trade_date, max({'moment': moment, 'deal_id': deal_id, 'price': price}) AS tick,
           first(price ORDER BY ts, deal_id, price) AS day_open, max(price) AS day_high,
           min(price) AS day_low
    FROM ${valid_ticks}
    GROUP BY ALL
)
SELECT symbol, tick.moment, tick.deal_id, tick.price, day_open, day_high, day_low,
       lead(tick.price) OVER w AS previous_close
FROM days
WINDOW w AS (PARTITION BY symbol ORDER BY trade_date DESC)
QUALIFY row_number() OVER w = 1
