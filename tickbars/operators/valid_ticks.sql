-- Feed rows with a symbol, a real moment, a deal number and a finite price.
SELECT * FROM ${timed_ticks} WHERE deal_id IS NOT NULL AND isfinite(price)
