SELECT ck, gwas_pvalue, cluster_id, snp_gene_dist
FROM (
  SELECT *, row_number() OVER (PARTITION BY ck ORDER BY gwas_pvalue DESC NULLS LAST, cluster_id ASC NULLS LAST, snp_gene_dist) AS rn
  FROM (SELECT concat_ws('_', ld_snp_rsID, gwas_snp, disease_efo_id, gene_id, gwas_pmid) AS ck,
               CAST(abs(CAST(GRCh38_pos AS BIGINT) - CAST(GRCh38_gene_pos AS BIGINT)) AS INTEGER) AS snp_gene_dist, *
        FROM associations
        WHERE gwas_source = 'GWAS Catalog'
          AND GRCh38_chrom IN ('1','2','3','4','5','6','7','8','9','10','11','12','13','14','15','16','17','18','19','20','21','22','X','Y','MT')
          AND GRCh38_gene_chrom = GRCh38_chrom
          AND abs(CAST(GRCh38_pos AS BIGINT) - CAST(GRCh38_gene_pos AS BIGINT)) <= 1000000)
)
WHERE rn = 1
