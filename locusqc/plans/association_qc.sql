WITH dict AS (
  SELECT term, score FROM (
    SELECT term, score, row_number() OVER (PARTITION BY term ORDER BY line_no DESC) AS rn
    FROM term_scores WHERE term IS NOT NULL AND term <> '' AND score IS NOT NULL)
  WHERE rn = 1
), base AS (
  SELECT row_number() OVER () AS rid, * FROM associations
), tokens AS (
  SELECT rid, unnest(t) AS token, generate_subscripts(t, 1) AS pos
  FROM (SELECT rid,
               string_split(regexp_replace(regexp_replace(vep_terms, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), ',+$', ''), ',') AS t
        FROM base WHERE vep_terms IS NOT NULL AND vep_terms <> 'N/A')
), best AS (
  SELECT rid, score, token FROM (
    SELECT tokens.rid, token, coalesce(dict.score, 0.0) AS score,
           row_number() OVER (PARTITION BY tokens.rid ORDER BY coalesce(dict.score, 0.0) DESC, pos) AS rn
    FROM tokens LEFT JOIN dict ON dict.term = tokens.token)
  WHERE rn = 1
), parts AS (
  SELECT b.*, best.score AS best_score, best.token AS best_token,
         CASE WHEN "GTEx" > 0.999975 AND NOT isnan("GTEx") THEN "GTEx" * 13.0 ELSE 0.0 END AS cg,
         "Fantom5" * 3.0 AS cf, "DHS" * 1.5 AS cd, "PCHiC" * 1.5 AS cp,
         ("GTEx" IS NULL OR "Fantom5" IS NULL OR "DHS" IS NULL OR "PCHiC" IS NULL) AS fg_missing
  FROM base b LEFT JOIN best ON best.rid = b.rid
), scored AS (
  SELECT "ld_snp_rsID", "chrom", "pos", "GRCh38_chrom", "GRCh38_pos", "afr_maf", "amr_maf", "eas_maf", "eur_maf", "sas_maf", "gene_symbol", "gene_id", "gene_chrom", "gene_tss", "GRCh38_gene_chrom", "GRCh38_gene_pos", "disease_name", "disease_efo_id", "score", "rank", "r2", "cluster_id", "gwas_source", "gwas_snp", "gwas_pvalue", "gwas_pvalue_description", "gwas_odds_ratio", "gwas_beta", "gwas_size", "gwas_pmid", "gwas_study", "gwas_reported_trait", "ls_snp_is_gwas_snp", "vep_terms", "vep_sum", "vep_mean", "GTEx", "VEP", "Fantom5", "DHS", "PCHiC", "Nearest", "Regulome", "VEP_reg",
         concat_ws('_', ld_snp_rsID, gwas_snp, disease_efo_id, gene_id, gwas_pmid) AS ck,
         coalesce(best_score, 0.0) AS vep_max_score,
         coalesce(best_token, '') AS vep_max_score_term,
         CASE WHEN "Nearest" IS NULL THEN CAST(0.0 AS DOUBLE) ELSE CAST(0.5 AS DOUBLE) END AS nearest_score,
         CASE WHEN fg_missing THEN 0.0 ELSE 0.5 + (0.4 * (((cg + cf) + cd) + cp)) / 19.0 END AS fg_score,
         CASE WHEN fg_missing THEN '' ELSE concat_ws(',',
              CASE WHEN cg > 0 AND NOT isnan(cg) THEN 'GTEx' END,
              CASE WHEN cf > 0 AND NOT isnan(cf) THEN 'FANTOM5' END,
              CASE WHEN cd > 0 AND NOT isnan(cd) THEN 'DHS' END,
              CASE WHEN cp > 0 AND NOT isnan(cp) THEN 'PCHiC' END) END AS fg_score_term,
         CASE WHEN GRCh38_chrom = GRCh38_gene_chrom AND GRCh38_pos IS NOT NULL AND GRCh38_gene_pos IS NOT NULL
              THEN CAST(least(abs(CAST(GRCh38_pos AS BIGINT) - CAST(GRCh38_gene_pos AS BIGINT)), 2147483647) AS INTEGER)
              ELSE 2147483647 END AS snp_gene_dist
  FROM parts
)
SELECT "ld_snp_rsID", "chrom", "pos", "GRCh38_chrom", "GRCh38_pos", "afr_maf", "amr_maf", "eas_maf", "eur_maf", "sas_maf", "gene_symbol", "gene_id", "gene_chrom", "gene_tss", "GRCh38_gene_chrom", "GRCh38_gene_pos", "disease_name", "disease_efo_id", "score", "rank", "r2", "cluster_id", "gwas_source", "gwas_snp", "gwas_pvalue", "gwas_pvalue_description", "gwas_odds_ratio", "gwas_beta", "gwas_size", "gwas_pmid", "gwas_study", "gwas_reported_trait", "ls_snp_is_gwas_snp", "vep_terms", "vep_sum", "vep_mean", "GTEx", "VEP", "Fantom5", "DHS", "PCHiC", "Nearest", "Regulome", "VEP_reg", ck, vep_max_score, vep_max_score_term, nearest_score, fg_score, fg_score_term, snp_gene_dist
FROM (
  SELECT *, row_number() OVER (PARTITION BY ck ORDER BY gwas_pvalue DESC NULLS LAST, cluster_id ASC NULLS LAST, "ld_snp_rsID" ASC NULLS LAST, "chrom" ASC NULLS LAST, "pos" ASC NULLS LAST, "GRCh38_chrom" ASC NULLS LAST, "GRCh38_pos" ASC NULLS LAST, "afr_maf" ASC NULLS LAST, "amr_maf" ASC NULLS LAST, "eas_maf" ASC NULLS LAST, "eur_maf" ASC NULLS LAST, "sas_maf" ASC NULLS LAST, "gene_symbol" ASC NULLS LAST, "gene_id" ASC NULLS LAST, "gene_chrom" ASC NULLS LAST, "gene_tss" ASC NULLS LAST, "GRCh38_gene_chrom" ASC NULLS LAST, "GRCh38_gene_pos" ASC NULLS LAST, "disease_name" ASC NULLS LAST, "disease_efo_id" ASC NULLS LAST, "score" ASC NULLS LAST, "rank" ASC NULLS LAST, "r2" ASC NULLS LAST, "gwas_source" ASC NULLS LAST, "gwas_snp" ASC NULLS LAST, "gwas_pvalue_description" ASC NULLS LAST, "gwas_odds_ratio" ASC NULLS LAST, "gwas_beta" ASC NULLS LAST, "gwas_size" ASC NULLS LAST, "gwas_pmid" ASC NULLS LAST, "gwas_study" ASC NULLS LAST, "gwas_reported_trait" ASC NULLS LAST, "ls_snp_is_gwas_snp" ASC NULLS LAST, "vep_terms" ASC NULLS LAST, "vep_sum" ASC NULLS LAST, "vep_mean" ASC NULLS LAST, "GTEx" ASC NULLS LAST, "VEP" ASC NULLS LAST, "Fantom5" ASC NULLS LAST, "DHS" ASC NULLS LAST, "PCHiC" ASC NULLS LAST, "Nearest" ASC NULLS LAST, "Regulome" ASC NULLS LAST, "VEP_reg" ASC NULLS LAST) AS rn
  FROM scored
  WHERE (vep_max_score >= 0.65 OR fg_score > 0 OR isnan(fg_score) OR nearest_score > 0)
    AND gwas_source = 'GWAS Catalog'
    AND GRCh38_chrom IN ('1','2','3','4','5','6','7','8','9','10','11','12','13','14','15','16','17','18','19','20','21','22','X','Y','MT')
    AND GRCh38_chrom = GRCh38_gene_chrom
    AND snp_gene_dist <= 1000000
)
WHERE rn = 1
