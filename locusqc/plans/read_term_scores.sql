SELECT line_no, uri, term, score
FROM term_scores
WHERE term IS NOT NULL AND term <> '' AND score IS NOT NULL
