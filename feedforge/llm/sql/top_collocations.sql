WITH pieces AS (
  SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
  FROM (
    SELECT coalesce(lang, 'und') AS lang,
           unnest(regexp_split_to_array(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                        '[.,;:!?\x0A-\x0D]')) AS piece
    FROM documents
  )
), frequent AS (
  SELECT lang, words, count(*) AS f
  FROM (
    SELECT lang, unnest(flatten([[words[i:i + size - 1] FOR i IN range(1, len(words) - size + 2)]
                                 FOR size IN range(1, 5)])) AS words
    FROM pieces
  )
  GROUP BY lang, words HAVING f >= 30
), inner_phrases AS (
  SELECT lang, f, unnest(flatten([[words[i:i + size - 1] FOR i IN range(1, len(words) - size + 2)]
                                  FOR size IN range(2, len(words))])) AS words
  FROM frequent
), cuts AS (
  SELECT lang, words, f AS a, unnest(range(1, len(words))) AS k
  FROM frequent c
  WHERE NOT EXISTS (FROM inner_phrases i WHERE i.lang = c.lang AND i.words = c.words AND 100 * i.f >= 80 * c.f)
), scored AS (
  SELECT c.lang, array_to_string(c.words, ' ') AS phrase, a, opening.f AS l, rest.f AS r,
         (2000000 * a::HUGEINT // (opening.f + rest.f))::BIGINT AS score
  FROM cuts c
  JOIN frequent opening ON opening.lang = c.lang AND opening.words = c.words[:k]
  JOIN frequent rest ON rest.lang = c.lang AND rest.words = c.words[k + 1:]
  QUALIFY row_number() OVER (PARTITION BY c.lang, c.words ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM scored JOIN (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
