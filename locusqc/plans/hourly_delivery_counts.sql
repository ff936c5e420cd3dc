WITH lines AS (
  SELECT DISTINCT file_name, line_no, delivered_at FROM association_lines
)
SELECT to_timestamp(floor(epoch_us(delivered_at) / 3600000000) * 3600) AS window_start,
       count(*) AS n_lines,
       count(DISTINCT file_name) AS n_files
FROM lines
GROUP BY 1
