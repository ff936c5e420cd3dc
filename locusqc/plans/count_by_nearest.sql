SELECT "Nearest", count(*) AS n_rows
FROM associations
WHERE gwas_source = 'GWAS Catalog'
GROUP BY "Nearest"
