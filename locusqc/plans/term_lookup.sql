SELECT term, uri, score, line_no
FROM (
  SELECT *, row_number() OVER (PARTITION BY term ORDER BY line_no DESC) AS rn
  FROM term_scores
  WHERE term IS NOT NULL AND term <> '' AND score IS NOT NULL
)
WHERE rn = 1
