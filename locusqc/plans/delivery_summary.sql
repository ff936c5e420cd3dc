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
SELECT file_name,
       min(delivered_at) AS first_delivered_at,
       count(*) AS n_lines,
       coalesce(bool_or(line_no = 1 AND line = concat_ws(chr(9), 'ld_snp_rsID', 'chrom', 'pos', 'GRCh38_chrom', 'GRCh38_pos', 'afr_maf', 'amr_maf', 'eas_maf', 'eur_maf', 'sas_maf', 'gene_symbol', 'gene_id', 'gene_chrom', 'gene_tss', 'GRCh38_gene_chrom', 'GRCh38_gene_pos', 'disease_name', 'disease_efo_id', 'score', 'rank', 'r2', 'cluster_id', 'gwas_source', 'gwas_snp', 'gwas_pvalue', 'gwas_pvalue_description', 'gwas_odds_ratio', 'gwas_beta', 'gwas_size', 'gwas_pmid', 'gwas_study', 'gwas_reported_trait', 'ls_snp_is_gwas_snp', 'vep_terms', 'vep_sum', 'vep_mean', 'GTEx', 'VEP', 'Fantom5', 'DHS', 'PCHiC', 'Nearest', 'Regulome', 'VEP_reg')), false) AS has_header,
       count(*) FILTER (WHERE line_no <> 1 AND line <> '' AND is_valid) AS n_rows,
       count(*) FILTER (WHERE line_no <> 1 AND line <> '' AND NOT is_valid) AS n_malformed
FROM classified
GROUP BY file_name
