WITH dict AS (
  SELECT term, score FROM (
    SELECT term, score, row_number() OVER (PARTITION BY term ORDER BY line_no DESC) AS rn
    FROM term_scores WHERE term IS NOT NULL AND term <> '' AND score IS NOT NULL)
  WHERE rn = 1
), lists AS (
  SELECT vep_terms, count(*) AS n_rows FROM associations GROUP BY vep_terms
), tokens AS (
  SELECT vep_terms, unnest(t) AS token, generate_subscripts(t, 1) AS pos
  FROM (SELECT vep_terms,
               string_split(regexp_replace(regexp_replace(vep_terms, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), ',+$', ''), ',') AS t
        FROM lists WHERE vep_terms IS NOT NULL AND vep_terms <> 'N/A')
), ranked AS (
  SELECT tokens.vep_terms, token, coalesce(dict.score, 0.0) AS score,
         row_number() OVER (PARTITION BY tokens.vep_terms ORDER BY coalesce(dict.score, 0.0) DESC, pos) AS rn
  FROM tokens LEFT JOIN dict ON dict.term = tokens.token
)
SELECT l.vep_terms,
       coalesce(r.score, 0.0) AS vep_max_score,
       coalesce(r.token, '') AS vep_max_score_term,
       l.n_rows
FROM lists l LEFT JOIN ranked r ON r.vep_terms = l.vep_terms AND r.rn = 1
