WITH parts AS (
  SELECT "GTEx" AS g, "Fantom5" AS f, "DHS" AS d, "PCHiC" AS p,
         CASE WHEN "GTEx" > 0.999975 AND NOT isnan("GTEx") THEN "GTEx" * 13.0 ELSE 0.0 END AS cg,
         "Fantom5" * 3.0 AS cf, "DHS" * 1.5 AS cd, "PCHiC" * 1.5 AS cp
  FROM associations
)
SELECT CASE WHEN g IS NULL OR f IS NULL OR d IS NULL OR p IS NULL THEN ''
            ELSE concat_ws(',',
                 CASE WHEN cg > 0 AND NOT isnan(cg) THEN 'GTEx' END,
                 CASE WHEN cf > 0 AND NOT isnan(cf) THEN 'FANTOM5' END,
                 CASE WHEN cd > 0 AND NOT isnan(cd) THEN 'DHS' END,
                 CASE WHEN cp > 0 AND NOT isnan(cp) THEN 'PCHiC' END) END AS fg_score_term,
       count(*) AS n_rows
FROM parts
GROUP BY 1
