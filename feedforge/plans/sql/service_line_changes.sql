SELECT doc_id, code_art, qte_ds, prix_unitaire_ds_ds, count(*) FILTER (month(run_time) = 4) AS n_before,
       count(*) FILTER (month(run_time) = 7) AS n_after
FROM (SELECT doc_id, file_id, run_time FROM ds_incoming QUALIFY count(*) OVER (PARTITION BY doc_id) = 2) d
JOIN ds_accepted l ON l.file_id = d.file_id AND nds_ds = doc_id
WHERE vehicle_key IS NOT NULL
GROUP BY ALL
HAVING n_before <> n_after
