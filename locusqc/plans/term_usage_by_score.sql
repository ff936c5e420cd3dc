WITH dict AS (
  SELECT term, score FROM (
    SELECT term, score, row_number() OVER (PARTITION BY term ORDER BY line_no DESC) AS rn
    FROM term_scores WHERE term IS NOT NULL AND term <> '' AND score IS NOT NULL)
  WHERE rn = 1
), lists AS (
  SELECT DISTINCT vep_terms FROM associations WHERE vep_terms IS NOT NULL AND vep_terms <> 'N/A'
), tokens AS (
  SELECT vep_terms,
         unnest(string_split(regexp_replace(regexp_replace(vep_terms, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), ',+$', ''), ',')) AS token
  FROM lists
), best AS (
  SELECT vep_terms, max(coalesce(score, 0.0)) AS score
  FROM tokens LEFT JOIN dict ON dict.term = tokens.token GROUP BY vep_terms
), used AS (
  SELECT coalesce(best.score, 0.0) AS score,
         concat_ws('_', ld_snp_rsID, gwas_snp, disease_efo_id, gene_id, gwas_pmid) AS ck,
         "Nearest" IS NULL AND NOT coalesce(
           0.5 + 0.4 * (CASE WHEN "GTEx" > 0.999975 AND NOT isnan("GTEx") THEN "GTEx" * 13.0 ELSE 0.0 END
                        + "Fantom5" * 3.0 + "DHS" * 1.5 + "PCHiC" * 1.5) / 19.0 > 0
           AND "GTEx" IS NOT NULL, false) AS deciding
  FROM associations LEFT JOIN best USING (vep_terms)
), levels AS (
  SELECT score, sum(n)::BIGINT AS n_terms
  FROM (SELECT score, 1 AS n FROM dict UNION ALL SELECT 0.0, 0) GROUP BY score
), counts AS (
  SELECT score, count(*) AS n_rows, count(DISTINCT ck) AS n_keys, count(*) FILTER (WHERE deciding) AS n_deciding
  FROM used GROUP BY score
)
SELECT score, n_terms, coalesce(n_rows, 0) AS n_rows, coalesce(n_keys, 0) AS n_keys, coalesce(n_deciding, 0) AS n_deciding
FROM levels LEFT JOIN counts USING (score)
