WITH lines AS (
  SELECT DISTINCT ON (file_name, line_no) file_name, line_no, delivered_at, line
  FROM association_lines
), split AS (
  SELECT *, string_split(line, chr(9)) AS x FROM lines
), classified AS (
  SELECT *, len(x) AS n_fields,
         (len(x) = 44
      AND (x[3] = '' OR (regexp_matches(x[3], '^[+-]?[0-9]+$') AND TRY_CAST(x[3] AS INTEGER) IS NOT NULL))
      AND (x[5] = '' OR (regexp_matches(x[5], '^[+-]?[0-9]+$') AND TRY_CAST(x[5] AS INTEGER) IS NOT NULL))
      AND (x[14] = '' OR (regexp_matches(x[14], '^[+-]?[0-9]+$') AND TRY_CAST(x[14] AS INTEGER) IS NOT NULL))
      AND (x[16] = '' OR (regexp_matches(x[16], '^[+-]?[0-9]+$') AND TRY_CAST(x[16] AS INTEGER) IS NOT NULL))
      AND (x[19] = '' OR regexp_matches(x[19], '^([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Inf|-Inf)$'))
      AND (x[20] = '' OR (regexp_matches(x[20], '^[+-]?[0-9]+$') AND TRY_CAST(x[20] AS INTEGER) IS NOT NULL))
      AND (x[21] = '' OR regexp_matches(x[21], '^([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Inf|-Inf)$'))
      AND (x[22] = '' OR (regexp_matches(x[22], '^[+-]?[0-9]+$') AND TRY_CAST(x[22] AS BIGINT) IS NOT NULL))
      AND (x[25] = '' OR regexp_matches(x[25], '^([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Inf|-Inf)$'))
      AND (x[33] = '' OR (regexp_matches(x[33], '^[+-]?[0-9]+$') AND TRY_CAST(x[33] AS INTEGER) IS NOT NULL))
      AND (x[35] = '' OR regexp_matches(x[35], '^([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Inf|-Inf)$'))
      AND (x[36] = '' OR regexp_matches(x[36], '^([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Inf|-Inf)$'))
      AND (x[37] = '' OR regexp_matches(x[37], '^([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Inf|-Inf)$'))
      AND (x[38] = '' OR regexp_matches(x[38], '^([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Inf|-Inf)$'))
      AND (x[39] = '' OR regexp_matches(x[39], '^([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Inf|-Inf)$'))
      AND (x[40] = '' OR regexp_matches(x[40], '^([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Inf|-Inf)$'))
      AND (x[41] = '' OR regexp_matches(x[41], '^([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Inf|-Inf)$'))
      AND (x[42] = '' OR regexp_matches(x[42], '^([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Inf|-Inf)$'))
      AND (x[43] = '' OR regexp_matches(x[43], '^([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Inf|-Inf)$'))
      AND (x[44] = '' OR regexp_matches(x[44], '^([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Inf|-Inf)$'))) AS is_valid
  FROM split
)
SELECT CASE WHEN x[1] <> '' THEN x[1] END AS "ld_snp_rsID",
       CASE WHEN x[2] <> '' THEN x[2] END AS "chrom",
       CASE WHEN x[3] <> '' THEN CAST(x[3] AS INTEGER) END AS "pos",
       CASE WHEN x[4] <> '' THEN x[4] END AS "GRCh38_chrom",
       CASE WHEN x[5] <> '' THEN CAST(x[5] AS INTEGER) END AS "GRCh38_pos",
       CASE WHEN x[6] <> '' THEN x[6] END AS "afr_maf",
       CASE WHEN x[7] <> '' THEN x[7] END AS "amr_maf",
       CASE WHEN x[8] <> '' THEN x[8] END AS "eas_maf",
       CASE WHEN x[9] <> '' THEN x[9] END AS "eur_maf",
       CASE WHEN x[10] <> '' THEN x[10] END AS "sas_maf",
       CASE WHEN x[11] <> '' THEN x[11] END AS "gene_symbol",
       CASE WHEN x[12] <> '' THEN x[12] END AS "gene_id",
       CASE WHEN x[13] <> '' THEN x[13] END AS "gene_chrom",
       CASE WHEN x[14] <> '' THEN CAST(x[14] AS INTEGER) END AS "gene_tss",
       CASE WHEN x[15] <> '' THEN x[15] END AS "GRCh38_gene_chrom",
       CASE WHEN x[16] <> '' THEN CAST(x[16] AS INTEGER) END AS "GRCh38_gene_pos",
       CASE WHEN x[17] <> '' THEN x[17] END AS "disease_name",
       CASE WHEN x[18] <> '' THEN x[18] END AS "disease_efo_id",
       CASE WHEN x[19] <> '' THEN CAST(x[19] AS DOUBLE) END AS "score",
       CASE WHEN x[20] <> '' THEN CAST(x[20] AS INTEGER) END AS "rank",
       CASE WHEN x[21] <> '' THEN CAST(x[21] AS DOUBLE) END AS "r2",
       CASE WHEN x[22] <> '' THEN CAST(x[22] AS BIGINT) END AS "cluster_id",
       CASE WHEN x[23] <> '' THEN x[23] END AS "gwas_source",
       CASE WHEN x[24] <> '' THEN x[24] END AS "gwas_snp",
       CASE WHEN x[25] <> '' THEN CAST(x[25] AS DOUBLE) END AS "gwas_pvalue",
       CASE WHEN x[26] <> '' THEN x[26] END AS "gwas_pvalue_description",
       CASE WHEN x[27] <> '' THEN x[27] END AS "gwas_odds_ratio",
       CASE WHEN x[28] <> '' THEN x[28] END AS "gwas_beta",
       CASE WHEN x[29] <> '' THEN x[29] END AS "gwas_size",
       CASE WHEN x[30] <> '' THEN x[30] END AS "gwas_pmid",
       CASE WHEN x[31] <> '' THEN x[31] END AS "gwas_study",
       CASE WHEN x[32] <> '' THEN x[32] END AS "gwas_reported_trait",
       CASE WHEN x[33] <> '' THEN CAST(x[33] AS INTEGER) END AS "ls_snp_is_gwas_snp",
       CASE WHEN x[34] <> '' THEN x[34] END AS "vep_terms",
       CASE WHEN x[35] <> '' THEN CAST(x[35] AS DOUBLE) END AS "vep_sum",
       CASE WHEN x[36] <> '' THEN CAST(x[36] AS DOUBLE) END AS "vep_mean",
       CASE WHEN x[37] <> '' THEN CAST(x[37] AS DOUBLE) END AS "GTEx",
       CASE WHEN x[38] <> '' THEN CAST(x[38] AS DOUBLE) END AS "VEP",
       CASE WHEN x[39] <> '' THEN CAST(x[39] AS DOUBLE) END AS "Fantom5",
       CASE WHEN x[40] <> '' THEN CAST(x[40] AS DOUBLE) END AS "DHS",
       CASE WHEN x[41] <> '' THEN CAST(x[41] AS DOUBLE) END AS "PCHiC",
       CASE WHEN x[42] <> '' THEN CAST(x[42] AS DOUBLE) END AS "Nearest",
       CASE WHEN x[43] <> '' THEN CAST(x[43] AS DOUBLE) END AS "Regulome",
       CASE WHEN x[44] <> '' THEN CAST(x[44] AS DOUBLE) END AS "VEP_reg"
FROM classified
WHERE line_no <> 1 AND line <> '' AND is_valid
