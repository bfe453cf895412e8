WITH bars AS ${minute_bars}, shifts(shift) AS (SELECT * FROM range(-5, 6) WHERE range != 0),
both_periods AS (SELECT * FROM ${shifted_matches} WHERE in_main_session),
train AS (
    WITH matches AS (SELECT * FROM both_periods WHERE trade_date < DATE '2019-12-16')
    SELECT * FROM ${pair_correlations} WHERE corr IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sec1, sec2
                               ORDER BY round(abs(corr) * sqrt(n_returns), 6) DESC, shift) = 1
), test AS (
    WITH matches AS (SELECT * FROM both_periods WHERE trade_date >= DATE '2019-12-16')
    SELECT * FROM ${pair_correlations}
)
SELECT sec1, sec2, shift, train.corr AS train_corr, coalesce(test.n_returns, 0) AS n_test,
       test.corr AS test_corr
FROM train LEFT JOIN test USING (sec1, sec2, shift)
