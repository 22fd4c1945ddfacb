WITH rules(host, path, verdict) AS (
  VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'), ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
), parts AS MATERIALIZED (
  SELECT row_number() OVER () AS row_id, page_id,
         translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                   'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
         regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
  FROM pages
), resolved AS (
  SELECT row_id, regexp_replace(host, '^.*@|\.*(:0*(80|443)?)?$', '', 'g') AS host,
         [coalesce(url_encode(try(url_decode(name))), name) FOR name IN string_split(path, '/')] AS names,
         list_reduce(names, lambda above, name: CASE WHEN name = '..' THEN regexp_replace(above, '[^/]+/$', '')
                                                     WHEN name IN ('', '.') THEN above
                                                     ELSE above || name || '/' END, '/') AS folder
  FROM parts
), spellings AS (
  SELECT row_id, false AS is_canonical, host, path FROM parts
  UNION ALL SELECT row_id, true, host, IF(names[-1] IN ('', '.', '..'), folder, rtrim(folder, '/')) FROM resolved
), judged AS (
  SELECT row_id, is_canonical, r.host || r.path AS rule, verdict
  FROM spellings s JOIN rules r ON ends_with('.' || s.host, '.' || r.host) AND starts_with(s.path, r.path)
  QUALIFY row_number() OVER (PARTITION BY row_id, is_canonical ORDER BY length(rule) DESC) = 1
)
SELECT page_id, host, path, spelled.rule, coalesce(spelled.verdict, canonical.verdict, 'allow') AS verdict
FROM parts
LEFT JOIN (FROM judged WHERE NOT is_canonical) spelled USING (row_id)
LEFT JOIN (FROM judged WHERE is_canonical) canonical USING (row_id)
