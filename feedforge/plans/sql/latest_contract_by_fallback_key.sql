SELECT vehicle_key, CASE WHEN imm_norm IS NOT NULL THEN 'imm' WHEN vin_norm IS NOT NULL THEN 'vin' ELSE 'ww' END AS key_source,
       file_id, row_no, client, date_debut_cp, date_fin_cp, count(*) OVER (PARTITION BY vehicle_key) AS n_contracts
FROM cp_current
QUALIFY row_number() OVER (PARTITION BY vehicle_key ORDER BY date_fin_cp DESC NULLS LAST, row_no) = 1
