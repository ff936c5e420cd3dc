WITH combos AS (
  SELECT "GTEx" AS g, "Fantom5" AS f, "DHS" AS d, "PCHiC" AS p, count(*) AS n_rows
  FROM associations GROUP BY ALL
), parts AS (
  SELECT *,
         CASE WHEN g > 0.999975 AND NOT isnan(g) THEN g * 13.0 ELSE 0.0 END AS cg,
         f * 3.0 AS cf, d * 1.5 AS cd, p * 1.5 AS cp
  FROM combos
)
SELECT g AS "GTEx", f AS "Fantom5", d AS "DHS", p AS "PCHiC",
       CASE WHEN g IS NULL OR f IS NULL OR d IS NULL OR p IS NULL THEN 0.0
            ELSE 0.5 + (0.4 * (((cg + cf) + cd) + cp)) / 19.0 END AS fg_score,
       CASE WHEN g IS NULL OR f IS NULL OR d IS NULL OR p IS NULL THEN ''
            ELSE concat_ws(',',
                 CASE WHEN cg > 0 AND NOT isnan(cg) THEN 'GTEx' END,
                 CASE WHEN cf > 0 AND NOT isnan(cf) THEN 'FANTOM5' END,
                 CASE WHEN cd > 0 AND NOT isnan(cd) THEN 'DHS' END,
                 CASE WHEN cp > 0 AND NOT isnan(cp) THEN 'PCHiC' END) END AS fg_score_term,
       n_rows
FROM parts
