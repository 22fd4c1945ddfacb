WITH RECURSIVE name_keys AS (
    SELECT name_key, sum(n)::BIGINT AS n_rows
    FROM (
        SELECT @label(name) AS name_key, n
        FROM (SELECT fournisseur_ds AS name, count(*) AS n FROM ds_current GROUP BY ALL
              UNION ALL SELECT supplier_cb, count(*) FROM cb_current GROUP BY ALL)
    )
    WHERE name_key <> ''
    GROUP BY ALL
), links AS MATERIALIZED (
    SELECT a.name_key AS member, b.name_key AS neighbour
    FROM name_keys a JOIN name_keys b ON abs(length(a.name_key) - length(b.name_key)) <= 1
    WHERE levenshtein(a.name_key, b.name_key) = 1
), reached AS (
    SELECT name_key, name_key AS member FROM name_keys
    UNION
    SELECT name_key, neighbour FROM reached JOIN links USING (member)
)
SELECT k.name_key, k.n_rows, first(member ORDER BY m.n_rows DESC, member) AS preferred_key, count(*) AS cluster_size
FROM name_keys k JOIN reached USING (name_key) JOIN name_keys m ON m.name_key = member
GROUP BY k.name_key, k.n_rows
