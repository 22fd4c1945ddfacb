WITH RECURSIVE seen AS (
    SELECT DISTINCT list_distinct(['imm:' || imm_norm, 'vin:' || vin_norm, 'ww:' || ww_norm]) AS together
    FROM (FROM parc_accepted UNION ALL BY NAME FROM cp_accepted)
), links AS MATERIALIZED (
    SELECT DISTINCT member, unnest(together) AS neighbour FROM (SELECT together, unnest(together) AS member FROM seen)
), reached AS (
    SELECT member AS identifier, member FROM links
    UNION
    SELECT identifier, neighbour FROM reached JOIN links USING (member)
)
SELECT identifier, min(member) AS group_id, count(*) AS n_identifiers, count(*) FILTER (member LIKE 'vin:%') AS n_vins
FROM reached
GROUP BY identifier
