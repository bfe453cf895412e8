SELECT *, CASE sign(shift) WHEN 1 THEN sec2 WHEN -1 THEN sec1 END AS leader
FROM ${shift_correlations}
QUALIFY row_number() OVER (PARTITION BY sec1, sec2
                           ORDER BY round(abs(corr), 9) DESC, abs(shift), shift) = 1
