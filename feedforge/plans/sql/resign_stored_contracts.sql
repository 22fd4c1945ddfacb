SELECT doc_id, sha256(@json(signed)) AS doc_sig,
       CASE WHEN old_sig IS NULL THEN 'missing' WHEN old_sig = doc_sig THEN 'equal' ELSE 'different' END AS previous_state
FROM (
    SELECT doc_id, doc_sig AS old_sig,
           struct_pack(imm_norm, vin_norm, ww_norm, imm, vin, ww, client, modele_long, date_debut_cp, date_fin_cp) AS signed
    FROM stored_contracts
)
