WITH matches AS ${sector_matches}
SELECT sec1, sec2, moment,
       if(min(r1) OVER w < max(r1) OVER w AND min(r2) OVER w < max(r2) OVER w,
          corr(r1, r2) OVER w, NULL) AS corr
FROM ${pair_returns}
WINDOW w AS (PARTITION BY sec1, sec2 ORDER BY moment ROWS 11 PRECEDING)
QUALIFY count(*) OVER w = 12
