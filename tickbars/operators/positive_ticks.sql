-- Valid ticks with a price above zero.
SELECT * FROM ${valid_ticks} WHERE price > 0
