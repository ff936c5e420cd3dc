WITH named AS (
  SELECT file_name, min(delivered_at) AS first_delivered_at
  FROM association_lines
  WHERE regexp_matches(file_name, '^release-[0-9]{4}-[0-9]{2}-[0-9]{2}/')
  GROUP BY file_name
), dated AS (
  SELECT file_name, TRY_CAST(substr(file_name, 9, 10) AS DATE) AS release_date, first_delivered_at
  FROM named
)
SELECT file_name, release_date, first_delivered_at,
       CAST(floor((epoch_us(first_delivered_at) - CAST(epoch_us(CAST(release_date AS TIMESTAMP)) AS BIGINT)) / 86400000000) AS INTEGER) AS days_late
FROM dated
WHERE release_date IS NOT NULL
