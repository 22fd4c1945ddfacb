WITH starts AS (
    SELECT *, row(etat_vehicule, client, locataire_parc) AS state
    FROM parc_versions
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY doc_id ORDER BY age)
)
SELECT doc_id AS vehicle_key, row_number() OVER vehicle::INT AS version, etat_vehicule, client, locataire_parc,
       modified_time AS valid_from, lead(modified_time) OVER vehicle AS valid_to,
       age > min(age) OVER (PARTITION BY doc_id, state) AS is_return
FROM starts
WINDOW vehicle AS (PARTITION BY doc_id ORDER BY age)
