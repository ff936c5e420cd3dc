WITH lines AS (
  SELECT DISTINCT file_name, line_no, line FROM association_lines
), firsts AS (
  SELECT file_name, min(delivered_at) AS first_at FROM association_lines GROUP BY file_name
), resends AS (
  SELECT file_name, substr(file_name, 1, length(file_name) - 11) || '.tsv' AS original_name, first_at AS resent_at
  FROM firsts WHERE suffix(file_name, '.resend.tsv')
), compared AS (
  SELECT r.file_name,
         (SELECT count(*) FROM (
             (SELECT line_no, line FROM lines WHERE file_name = r.file_name
              EXCEPT SELECT line_no, line FROM lines WHERE file_name = r.original_name)
             UNION ALL
             (SELECT line_no, line FROM lines WHERE file_name = r.original_name
              EXCEPT SELECT line_no, line FROM lines WHERE file_name = r.file_name))) AS n_diff
  FROM resends r
)
SELECT r.file_name, r.original_name, o.first_at AS original_delivered_at, r.resent_at,
       (o.first_at IS NOT NULL AND c.n_diff = 0) AS same_content
FROM resends r
LEFT JOIN firsts o ON o.file_name = r.original_name
LEFT JOIN compared c ON c.file_name = r.file_name
