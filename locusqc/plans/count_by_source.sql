SELECT gwas_source, count(*) AS n_rows FROM associations GROUP BY gwas_source
