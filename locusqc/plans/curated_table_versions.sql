WITH k AS (SELECT version_id, count(DISTINCT ck) AS n FROM curated_rows GROUP BY 1),
d AS (SELECT version_id, list_sort(list(DISTINCT file_name)) AS l FROM curated_deliveries GROUP BY 1),
v AS (SELECT DISTINCT * FROM curated_versions),
ids AS (SELECT version_id FROM v UNION SELECT version_id FROM k UNION SELECT version_id FROM d)
SELECT version_id, parent_id, kind, created_at, coalesce(n, 0) AS n_keys,
       coalesce(len(l), 0)::BIGINT AS n_deliveries, coalesce(l, []::VARCHAR[]) AS deliveries
FROM ids LEFT JOIN v USING (version_id) LEFT JOIN k USING (version_id) LEFT JOIN d USING (version_id)
