SELECT * FROM associations WHERE gwas_source = 'GWAS Catalog'
