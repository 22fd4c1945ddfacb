WITH RECURSIVE docs AS MATERIALIZED (
  SELECT row_number() OVER () AS row_id, doc_id,
         regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                            '[^\x20\x09-\x0D]+') AS words
  FROM documents
), shingles AS MATERIALIZED (
  SELECT DISTINCT row_id, unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
  FROM docs WHERE len(words) > 0
), sizes AS (
  SELECT row_id, count(*) AS n FROM shingles GROUP BY row_id
), links AS MATERIALIZED (
  SELECT a, b
  FROM (SELECT x.row_id AS a, y.row_id AS b, count(*) AS shared FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL)
  JOIN sizes sa ON sa.row_id = a JOIN sizes sb ON sb.row_id = b
  WHERE 100 * shared >= 80 * (sa.n + sb.n - shared)
), reach(a, b) AS (
  SELECT row_id, row_id FROM docs
  UNION
  SELECT reach.a, links.b FROM reach JOIN links ON reach.b = links.a
)
SELECT own.doc_id, coalesce(any_value(n), 0) AS n_shingles, min(other.doc_id) AS component_id, count(*) AS component_size
FROM docs own JOIN reach ON a = own.row_id JOIN docs other ON b = other.row_id LEFT JOIN sizes ON sizes.row_id = own.row_id
GROUP BY own.row_id, own.doc_id
