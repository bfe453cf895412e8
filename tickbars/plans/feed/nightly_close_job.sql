WITH landed AS (
    SELECT deal_id, symbol, ts, trade_date, price, volume FROM ${line_ticks}
    QUALIFY row_number() OVER (PARTITION BY deal_id ORDER BY file_name DESC, line_no DESC) = 1
), used AS (
    SELECT * FROM landed
    UNION ALL
    SELECT deal_id, symbol, ts, trade_date, price, volume
    FROM ${valid_ticks} ANTI JOIN landed USING (deal_id)
    WHERE symbol != ''
    QUALIFY row_number() OVER (PARTITION BY deal_id
                               ORDER BY received_at DESC, moment DESC, price DESC, symbol DESC) = 1
), deals AS (
    SELECT d.*, NOT is_cancelled
           AND EXISTS (FROM instruments i
                       WHERE i.symbol = d.symbol AND coalesce(d.trade_date <= expiry_date, true))
           AND EXISTS (FROM trading_sessions s
                       WHERE s.trade_date = d.trade_date
                         AND hour(ts) * 100 + minute(ts) BETWEEN time_from AND time_to - 1)
           AS is_official
    FROM ${noticed_ticks} d
)
SELECT symbol, trade_date, count(*) FILTER (is_cancelled) AS n_cancelled,
       count(*) FILTER (NOT is_cancelled AND NOT is_official) AS n_held,
       count(*) FILTER (is_official) AS n_official,
       first(amended_price ORDER BY ts, deal_id) FILTER (is_official) AS open,
       max(amended_price) FILTER (is_official) AS high,
       min(amended_price) FILTER (is_official) AS low,
       last(amended_price ORDER BY ts, deal_id) FILTER (is_official) AS close
FROM deals
GROUP BY symbol, trade_date
