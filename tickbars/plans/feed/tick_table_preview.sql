SELECT (row_number() OVER (
           ORDER BY received_at, deal_id NULLS FIRST, symbol NULLS FIRST, moment NULLS FIRST,
                    price NULLS FIRST, volume NULLS FIRST, open_pos NULLS FIRST,
                    trade_system NULLS FIRST, direction NULLS FIRST
       ))::INT AS position, *
FROM ticks
QUALIFY position <= 20
