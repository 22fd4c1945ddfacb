SELECT vehicle_key AS doc_id, file_id, row_no, age, unnest(signed), sha256(@json(signed)) AS sig
FROM (
    SELECT *, struct_pack(imm_norm, vin_norm, ww_norm, imm, vin, ww, client, modele_long,
                          date_debut_cp := date_debut_cp::VARCHAR, date_fin_cp := date_fin_cp::VARCHAR) AS signed
    FROM cp_latest
    WHERE vehicle_key IS NOT NULL
)
