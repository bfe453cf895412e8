SELECT DISTINCT deal_id, symbol, ts, price, trade_date FROM ${valid_ticks}
