WITH r AS (SELECT DISTINCT ON (version_id, ck) * FROM curated_rows),
p AS (SELECT DISTINCT version_id, parent_id FROM curated_versions WHERE parent_id IS NOT NULL),
n AS (SELECT p.parent_id AS par, r.* FROM r JOIN p USING (version_id)),
o AS (SELECT p.version_id AS ver, r.* FROM r JOIN p ON p.parent_id = r.version_id),
b AS (
  SELECT coalesce(n.version_id, o.ver) AS version_id, coalesce(n.par, o.version_id) AS parent_id, coalesce(n.ck, o.ck) AS ck,
         n.ck IS NULL AS gone, o.ck IS NULL AS fresh, o.gwas_pvalue AS old_pvalue, n.gwas_pvalue AS new_pvalue,
         list_filter([
           CASE WHEN n.cluster_id IS DISTINCT FROM o.cluster_id THEN 'cluster_id' END,
           CASE WHEN n.gwas_pvalue IS DISTINCT FROM o.gwas_pvalue THEN 'gwas_pvalue' END,
           CASE WHEN n.vep_max_score IS DISTINCT FROM o.vep_max_score THEN 'vep_max_score' END,
           CASE WHEN n.vep_max_score_term IS DISTINCT FROM o.vep_max_score_term THEN 'vep_max_score_term' END,
           CASE WHEN n.nearest_score IS DISTINCT FROM o.nearest_score THEN 'nearest_score' END,
           CASE WHEN n.fg_score IS DISTINCT FROM o.fg_score THEN 'fg_score' END,
           CASE WHEN n.fg_score_term IS DISTINCT FROM o.fg_score_term THEN 'fg_score_term' END,
           CASE WHEN n.snp_gene_dist IS DISTINCT FROM o.snp_gene_dist THEN 'snp_gene_dist' END], lambda x: x IS NOT NULL) AS changed
  FROM n FULL JOIN o ON n.version_id = o.ver AND n.ck = o.ck
)
SELECT version_id, parent_id, ck, CASE WHEN fresh THEN 'added' WHEN gone THEN 'removed' ELSE 'changed' END AS change,
       CASE WHEN fresh OR gone THEN []::VARCHAR[] ELSE changed END AS changed_columns, old_pvalue, new_pvalue
FROM b WHERE fresh OR gone OR len(changed) > 0
