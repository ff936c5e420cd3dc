SELECT term,
       count(*) AS n_lines,
       count(DISTINCT score) AS n_scores,
       arg_min(score, line_no) AS first_score,
       arg_max(score, line_no) AS last_score
FROM term_scores
WHERE term IS NOT NULL AND term <> '' AND score IS NOT NULL
GROUP BY term
HAVING count(*) >= 2
