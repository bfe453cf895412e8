-- The defined main-session correlations of one-minute returns, with at least ten returns.
WITH bars AS ${minute_bars}, shifts(shift) AS (SELECT * FROM range(-5, 6)),
matches AS (SELECT * FROM ${shifted_matches} WHERE in_main_session)
SELECT sec1, sec2, shift, n_returns, corr FROM ${pair_correlations}
WHERE n_returns >= 10 AND corr IS NOT NULL
