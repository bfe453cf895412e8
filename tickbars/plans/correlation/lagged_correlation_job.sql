SELECT * FROM ${lagged_correlation_keep_undefined} WHERE corr IS NOT NULL
