SELECT ld_snp_rsID, gwas_snp, disease_efo_id, gene_id, gwas_pmid,
       concat_ws('_', ld_snp_rsID, gwas_snp, disease_efo_id, gene_id, gwas_pmid) AS ck
FROM associations
