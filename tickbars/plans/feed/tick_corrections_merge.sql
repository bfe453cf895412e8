WITH used AS (
    SELECT * FROM ${valid_ticks}
    QUALIFY row_number() OVER (
        PARTITION BY deal_id
        ORDER BY received_at DESC, moment DESC, price DESC, symbol DESC, volume DESC NULLS LAST
    ) = 1
)
SELECT deal_id, symbol, moment, amended_price AS price, amended_volume AS volume, correction_id
FROM ${noticed_ticks}
WHERE NOT is_cancelled
