-- The newest archived candles with a real moment and a positive close.
SELECT * FROM ${newest_candles} WHERE ts IS NOT NULL AND isfinite(close) AND close > 0
