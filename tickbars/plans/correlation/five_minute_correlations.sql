-- The defined same-bar correlations of five-minute returns.
WITH bars AS ${five_minute_bars}, matches AS ${shared_bars}
SELECT sec1, sec2, n_returns, corr FROM ${pair_correlations} WHERE corr IS NOT NULL
