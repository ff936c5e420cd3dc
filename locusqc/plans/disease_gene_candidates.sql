SELECT disease_efo_id,
       count(DISTINCT gene_id) AS n_genes,
       count(DISTINCT ld_snp_rsID) AS n_variants,
       count(*) AS n_rows
FROM associations
WHERE gwas_source = 'GWAS Catalog'
  AND GRCh38_chrom IN ('1','2','3','4','5','6','7','8','9','10','11','12','13','14','15','16','17','18','19','20','21','22','X','Y','MT')
  AND GRCh38_gene_chrom = GRCh38_chrom
  AND abs(CAST(GRCh38_pos AS BIGINT) - CAST(GRCh38_gene_pos AS BIGINT)) <= 1000000
  AND disease_efo_id IS NOT NULL AND gene_id IS NOT NULL
GROUP BY disease_efo_id
