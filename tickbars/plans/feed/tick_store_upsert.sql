WITH stored AS (
    SELECT deal_id, {'symbol': symbol, 'moment': moment, 'price': price} AS before
    FROM ${valid_ticks}
    QUALIFY row_number() OVER (PARTITION BY deal_id
                               ORDER BY received_at DESC, moment DESC, price DESC, symbol DESC) = 1
), landed AS (
    SELECT deal_id, {'symbol': symbol, 'moment': moment, 'price': price} AS after FROM ${line_ticks}
    QUALIFY row_number() OVER (PARTITION BY deal_id ORDER BY file_name DESC, line_no DESC) = 1
)
SELECT deal_id, unnest(coalesce(after, before)),
       CASE WHEN after IS NULL THEN 'kept' WHEN before IS NULL THEN 'inserted'
            WHEN before = after THEN 'confirmed' ELSE 'updated' END AS status
FROM stored FULL JOIN landed USING (deal_id)
