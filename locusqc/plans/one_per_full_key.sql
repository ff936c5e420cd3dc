SELECT "ld_snp_rsID", "chrom", "pos", "GRCh38_chrom", "GRCh38_pos", "afr_maf", "amr_maf", "eas_maf", "eur_maf", "sas_maf", "gene_symbol", "gene_id", "gene_chrom", "gene_tss", "GRCh38_gene_chrom", "GRCh38_gene_pos", "disease_name", "disease_efo_id", "score", "rank", "r2", "cluster_id", "gwas_source", "gwas_snp", "gwas_pvalue", "gwas_pvalue_description", "gwas_odds_ratio", "gwas_beta", "gwas_size", "gwas_pmid", "gwas_study", "gwas_reported_trait", "ls_snp_is_gwas_snp", "vep_terms", "vep_sum", "vep_mean", "GTEx", "VEP", "Fantom5", "DHS", "PCHiC", "Nearest", "Regulome", "VEP_reg"
FROM (
  SELECT *, row_number() OVER (PARTITION BY ld_snp_rsID, gwas_snp, disease_efo_id, gene_id, gwas_pmid ORDER BY gwas_pvalue DESC NULLS LAST, cluster_id ASC NULLS LAST, "ld_snp_rsID" ASC NULLS LAST, "chrom" ASC NULLS LAST, "pos" ASC NULLS LAST, "GRCh38_chrom" ASC NULLS LAST, "GRCh38_pos" ASC NULLS LAST, "afr_maf" ASC NULLS LAST, "amr_maf" ASC NULLS LAST, "eas_maf" ASC NULLS LAST, "eur_maf" ASC NULLS LAST, "sas_maf" ASC NULLS LAST, "gene_symbol" ASC NULLS LAST, "gene_id" ASC NULLS LAST, "gene_chrom" ASC NULLS LAST, "gene_tss" ASC NULLS LAST, "GRCh38_gene_chrom" ASC NULLS LAST, "GRCh38_gene_pos" ASC NULLS LAST, "disease_name" ASC NULLS LAST, "disease_efo_id" ASC NULLS LAST, "score" ASC NULLS LAST, "rank" ASC NULLS LAST, "r2" ASC NULLS LAST, "gwas_source" ASC NULLS LAST, "gwas_snp" ASC NULLS LAST, "gwas_pvalue_description" ASC NULLS LAST, "gwas_odds_ratio" ASC NULLS LAST, "gwas_beta" ASC NULLS LAST, "gwas_size" ASC NULLS LAST, "gwas_pmid" ASC NULLS LAST, "gwas_study" ASC NULLS LAST, "gwas_reported_trait" ASC NULLS LAST, "ls_snp_is_gwas_snp" ASC NULLS LAST, "vep_terms" ASC NULLS LAST, "vep_sum" ASC NULLS LAST, "vep_mean" ASC NULLS LAST, "GTEx" ASC NULLS LAST, "VEP" ASC NULLS LAST, "Fantom5" ASC NULLS LAST, "DHS" ASC NULLS LAST, "PCHiC" ASC NULLS LAST, "Nearest" ASC NULLS LAST, "Regulome" ASC NULLS LAST, "VEP_reg" ASC NULLS LAST) AS rn
  FROM (SELECT concat_ws('_', ld_snp_rsID, gwas_snp, disease_efo_id, gene_id, gwas_pmid) AS ck, * FROM associations)
)
WHERE rn = 1
