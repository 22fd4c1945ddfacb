SELECT sha256(@json(signed)) AS line_sig, * EXCLUDE (signed)
FROM (
    SELECT DISTINCT nds_ds, imm_norm, date_ds, code_art, qte_ds, mt_ht_ds, struct_pack(
        nds_ds, imm_norm, date_ds, code_art, qte_ds := @number_text(qte_ds), mt_ht_ds := @number_text(mt_ht_ds)) AS signed
    FROM fleet_accepted
    WHERE nds_ds IS NOT NULL AND imm_norm IS NOT NULL
)
