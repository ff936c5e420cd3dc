WITH rows_ AS (
  SELECT DISTINCT * FROM associations
), keyed AS (
  SELECT *, concat_ws('_', ld_snp_rsID, gwas_snp, disease_efo_id, gene_id, gwas_pmid) AS ck FROM rows_
), tops AS (
  SELECT ck, max(gwas_pvalue) AS top_pvalue, bool_and(gwas_pvalue IS NULL) AS all_null FROM keyed GROUP BY ck
)
SELECT k.ck, t.top_pvalue, count(*) AS n_tied, count(DISTINCT k.cluster_id) AS n_clusters
FROM keyed k JOIN tops t ON k.ck = t.ck
WHERE (t.all_null AND k.gwas_pvalue IS NULL) OR (NOT t.all_null AND k.gwas_pvalue = t.top_pvalue)
GROUP BY k.ck, t.top_pvalue
HAVING count(*) >= 2
