WITH RECURSIVE up AS (
  SELECT version_id, parent_id AS a FROM curated_versions WHERE parent_id IS NOT NULL
  UNION
  SELECT up.version_id, v.parent_id FROM up JOIN curated_versions v ON v.version_id = up.a WHERE v.parent_id IS NOT NULL
), again AS (
  SELECT DISTINCT d.file_name FROM curated_deliveries d
  JOIN up ON up.version_id = d.version_id AND up.a <> d.version_id
  JOIN curated_deliveries e ON e.version_id = up.a AND e.file_name = d.file_name
), arrived AS (SELECT file_name, min(delivered_at) AS arrival FROM association_lines GROUP BY 1)
SELECT file_name, 'unmerged' AS fault, 0::BIGINT AS n_versions, arrival AS first_delivered_at
FROM arrived WHERE file_name NOT IN (SELECT file_name FROM curated_deliveries)
UNION ALL
SELECT file_name, 'repeated', (SELECT count(DISTINCT version_id) FROM curated_deliveries c WHERE c.file_name = again.file_name), arrival
FROM again LEFT JOIN arrived USING (file_name)
