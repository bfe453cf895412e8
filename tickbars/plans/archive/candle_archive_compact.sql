SELECT symbol, moment, open, high, low, close, run_id, n_versions
FROM ${newest_candles}
WHERE epoch_ms(ts) % 300000 = 0 AND isfinite(low) AND isfinite(high)
  AND open BETWEEN low AND high AND close BETWEEN low AND high
