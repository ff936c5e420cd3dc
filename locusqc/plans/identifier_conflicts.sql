WITH p AS (
  SELECT 'variant_position' AS kind, ld_snp_rsID AS id, GRCh38_chrom AS a, GRCh38_pos AS b FROM associations
  UNION ALL SELECT 'gene_position', gene_id, GRCh38_gene_chrom, GRCh38_gene_pos FROM associations
  UNION ALL SELECT 'gene_symbol', gene_id, gene_symbol, 0 FROM associations
  UNION ALL SELECT 'disease_name', disease_efo_id, disease_name, 0 FROM associations
), v AS (
  SELECT kind, id, a, b, count(*) AS n FROM p WHERE id IS NOT NULL AND a IS NOT NULL AND b IS NOT NULL GROUP BY ALL
)
SELECT kind, id, count(*) AS n_values, sum(n)::BIGINT AS n_rows, (sum(n) - max(n))::BIGINT AS n_minority
FROM v GROUP BY kind, id HAVING count(*) > 1
