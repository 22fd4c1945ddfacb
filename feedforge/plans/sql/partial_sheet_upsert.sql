WITH texts AS (
    PIVOT (FROM staged_cells WHERE feed = 'parc')
    ON column_name IN ('imm', 'vin', 'ww', 'date_mec', 'locataire_parc', 'etat_vehicule', 'modele', 'client', 'societe')
    USING max(value)
), typed AS (
    SELECT * REPLACE (@date(date_mec) AS date_mec),
           coalesce(lower(@alphanumeric(imm)), upper(@alphanumeric(vin)), lower(@alphanumeric(ww))) AS doc_id
    FROM texts
), brought AS (
    SELECT t.*, run_time, row(imm, vin, ww, date_mec, locataire_parc, etat_vehicule, modele, client, societe) AS content
    FROM typed t JOIN picks USING (feed, file_id) JOIN accepted_files USING (feed, file_id)
    WHERE doc_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_time, doc_id ORDER BY age DESC, row_no DESC) = 1
), written AS (
    FROM brought
    JOIN (SELECT feed, file_id, list(column_name) AS bound FROM column_bindings WHERE n_matches > 0 GROUP BY ALL)
    USING (feed, file_id)
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY doc_id ORDER BY run_time)
)
SELECT doc_id,
       last(imm ORDER BY run_time) FILTER ('imm' IN bound) AS imm,
       last(vin ORDER BY run_time) FILTER ('vin' IN bound) AS vin,
       last(ww ORDER BY run_time) FILTER ('ww' IN bound) AS ww,
       last(date_mec ORDER BY run_time) FILTER ('date_mec' IN bound) AS date_mec,
       last(locataire_parc ORDER BY run_time) FILTER ('locataire_parc' IN bound) AS locataire_parc,
       last(etat_vehicule ORDER BY run_time) FILTER ('etat_vehicule' IN bound) AS etat_vehicule,
       last(modele ORDER BY run_time) FILTER ('modele' IN bound) AS modele,
       last(client ORDER BY run_time) FILTER ('client' IN bound) AS client,
       last(societe ORDER BY run_time) FILTER ('societe' IN bound) AS societe,
       max(run_time) AS updated_at
FROM written
GROUP BY doc_id
