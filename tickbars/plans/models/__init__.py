"""Models fitted to market data. Spark aggregates the data; only parameters are collected."""
