WITH terms AS (
  SELECT is_item, id,
         unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                   '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
  FROM (SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark)
), postings AS (
  SELECT id AS doc_id, term, count(*) AS tf, sum(count(*)) OVER (PARTITION BY id) AS length,
         count(*) OVER (PARTITION BY term) AS df
  FROM terms WHERE NOT is_item GROUP BY id, term
), impacts AS (
  SELECT doc_id, term,
         floor(1000 * ln((2 * n_docs + 2) / (2 * df + 1)))::BIGINT
         * (1000000000 * tf // (1000 * tf + 8 * (100 - 75 + 75 * length * n_docs // n_terms))) AS impact
  FROM postings, (SELECT count(DISTINCT doc_id) AS n_docs, sum(tf) AS n_terms FROM postings)
)
SELECT id AS item_id, (row_number() OVER (PARTITION BY id ORDER BY sum(impact) DESC, doc_id))::INT AS rank,
       doc_id, sum(impact)::BIGINT AS score
FROM terms JOIN impacts USING (term)
WHERE is_item
GROUP BY id, doc_id HAVING score > 0
QUALIFY rank <= 10
