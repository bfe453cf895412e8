-- The correlation of the returns between consecutive "matches"; null where a leg is constant.
SELECT sec1, sec2, width_ms, shift, count(*) AS n_returns,
       if(min(r1) < max(r1) AND min(r2) < max(r2), corr(r1, r2), NULL) AS corr
FROM ${pair_returns}
GROUP BY ALL
