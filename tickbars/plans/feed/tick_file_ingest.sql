SELECT file_name, line_no, symbol, trade_system, ts, deal_id, price, volume, open_pos, direction
FROM ${line_ticks}
