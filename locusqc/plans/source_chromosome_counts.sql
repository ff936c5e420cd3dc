SELECT gwas_source, GRCh38_chrom, 0 AS level, count(*) AS n_rows FROM associations GROUP BY gwas_source, GRCh38_chrom
UNION ALL
SELECT gwas_source, NULL, 1, count(*) FROM associations GROUP BY gwas_source
UNION ALL
SELECT NULL, NULL, 2, count(*) FROM associations
