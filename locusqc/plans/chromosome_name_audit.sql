WITH names AS (
  SELECT 'variant' AS field, GRCh38_chrom AS name FROM associations
  UNION ALL
  SELECT 'gene', GRCh38_gene_chrom FROM associations
)
SELECT field, name, count(*) AS n_rows
FROM names
WHERE name IS NULL
   OR name NOT IN ('1','2','3','4','5','6','7','8','9','10','11','12','13','14','15','16','17','18','19','20','21','22','X','Y','MT')
GROUP BY field, name
