WITH texts AS MATERIALIZED (
  SELECT row_number() OVER () AS row_id, * EXCLUDE (text),
         regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
  FROM (SELECT false AS is_item, doc_id, text FROM documents
        UNION ALL BY NAME SELECT true AS is_item, item_id::VARCHAR AS item_id, text FROM benchmark)
), windows AS MATERIALIZED (
  SELECT item_id, least(len(words), 10) AS size,
         unnest([array_to_string(words[i:i + 9], ' ') FOR i IN range(1, greatest(len(words) - 8, 2))]) AS passage
  FROM texts WHERE is_item AND len(words) > 0
), passages AS (
  SELECT row_id, unnest(range(1, len(words) - size + 2)) AS first,
         unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS passage
  FROM texts JOIN (SELECT DISTINCT size FROM windows) ON size <= len(words) WHERE NOT is_item
), found AS (
  SELECT row_id, count(DISTINCT word_no) AS n_hit, count(DISTINCT item_id) AS n_items,
         string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
  FROM (SELECT row_id, item_id, unnest(range(first, first + size)) AS word_no FROM passages JOIN windows USING (passage))
  GROUP BY row_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, found.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN found USING (row_id) WHERE NOT is_item
