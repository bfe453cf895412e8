-- Each deal as it was last received.
SELECT * FROM ${valid_ticks}
QUALIFY row_number() OVER (
    PARTITION BY deal_id
    ORDER BY received_at DESC, moment DESC, price DESC, symbol DESC, volume DESC, direction DESC
) = 1
