"""Trading analytics: volume, order flow, volatility, misprints and trading gaps."""
