WITH shapes AS (
    SELECT symbol, (lead(close, 3) OVER w - close) / close AS outcome,
           lag(open) OVER w AS open1, lag(close) OVER w AS close1,
           lag(open, 2) OVER w AS open2, lag(close, 2) OVER w AS close2,
           ['any',
            if(close > open AND close1 < open1 AND open <= close1 AND close >= open1,
               'engulf_up', NULL),
            if(close < open AND close1 > open1 AND open >= close1 AND close <= open1,
               'engulf_down', NULL),
            if(close > open AND close1 > open1 AND close2 > open2, 'three_up', NULL),
            if(close < open AND close1 < open1 AND close2 < open2, 'three_down', NULL)] AS patterns
    FROM ${current_closes}
    WHERE isfinite(open) AND isfinite(high) AND isfinite(low) AND least(open, high, low) > 0
    WINDOW w AS (PARTITION BY symbol, trade_date ORDER BY moment)
)
SELECT symbol, pattern, count(*) AS n_cases, count(*) FILTER (outcome > 0) AS n_up,
       avg(outcome) AS mean_outcome
FROM (SELECT *, unnest(patterns) AS pattern FROM shapes)
WHERE outcome IS NOT NULL AND pattern IS NOT NULL
GROUP BY ALL
