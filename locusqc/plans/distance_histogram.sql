SELECT CAST(floor(abs(CAST(GRCh38_pos AS BIGINT) - CAST(GRCh38_gene_pos AS BIGINT)) / 100000) AS INTEGER) AS bin,
       count(*) AS n_rows
FROM associations
WHERE gwas_source = 'GWAS Catalog'
  AND GRCh38_chrom IN ('1','2','3','4','5','6','7','8','9','10','11','12','13','14','15','16','17','18','19','20','21','22','X','Y','MT')
  AND GRCh38_gene_chrom = GRCh38_chrom
  AND GRCh38_pos IS NOT NULL AND GRCh38_gene_pos IS NOT NULL
GROUP BY 1
