SELECT vehicle_key AS doc_id, file_id, modified_time, age, unnest(signed), sha256(@json(signed)) AS sig
FROM (
    SELECT *, struct_pack(imm, vin, ww, date_mec, locataire_parc, etat_vehicule, modele, client, societe,
                          imm_norm, vin_norm, ww_norm, _id := vehicle_key, vehicle_id := vehicle_key) AS signed
    FROM parc_accepted
    WHERE vehicle_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY file_id, vehicle_key ORDER BY row_no DESC) = 1
)
