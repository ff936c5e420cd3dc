WITH keyed AS (
  SELECT concat_ws('_', ld_snp_rsID, gwas_snp, disease_efo_id, gene_id, gwas_pmid) AS ck,
         ld_snp_rsID, gwas_snp, disease_efo_id, gene_id, gwas_pmid
  FROM associations
)
SELECT ck,
       count(DISTINCT (ld_snp_rsID, gwas_snp, disease_efo_id, gene_id, gwas_pmid)) AS n_tuples,
       count(*) AS n_rows
FROM keyed
GROUP BY ck
HAVING count(DISTINCT (ld_snp_rsID, gwas_snp, disease_efo_id, gene_id, gwas_pmid)) >= 2
