WITH dict AS (
  SELECT DISTINCT term FROM term_scores WHERE term IS NOT NULL AND term <> '' AND score IS NOT NULL
), rows_ AS (
  SELECT row_number() OVER () AS rid,
         string_split(regexp_replace(regexp_replace(vep_terms, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), ',+$', ''), ',') AS t
  FROM associations WHERE vep_terms IS NOT NULL AND vep_terms <> 'N/A'
), tokens AS (
  SELECT rid, unnest(t) AS token FROM rows_
)
SELECT token, count(DISTINCT rid) AS n_rows, count(*) AS n_occurrences
FROM tokens
WHERE token NOT IN (SELECT term FROM dict)
GROUP BY token
