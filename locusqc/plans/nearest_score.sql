SELECT "Nearest",
       CASE WHEN "Nearest" IS NULL THEN CAST(0.0 AS DOUBLE) ELSE CAST(0.5 AS DOUBLE) END AS nearest_score,
       CASE WHEN "Nearest" IS NULL OR "Nearest" = 0 THEN CAST(0.0 AS DOUBLE) ELSE CAST(0.5 AS DOUBLE) END AS nearest_score_zero_absent,
       count(*) AS n_rows
FROM associations
GROUP BY "Nearest"
