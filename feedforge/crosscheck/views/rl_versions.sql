SELECT * EXCLUDE (head, tail),
       sha256(@json(head)[:-2] || ',"nbr_jours_rl":' || coalesce(@number_text(nbr_jours_rl), 'null') || ','
              || @json(tail)[2:]) AS sig
FROM (
    SELECT reference_rl AS doc_id, * EXCLUDE (vehicle_key, folder_id, modified_time), imm_norm AS vehicle_id,
           struct_pack(reference_rl, date_rl, imm, date_debut_rl, date_fin_rl) AS head,
           struct_pack(motif_rl, imm_norm, vehicle_id := imm_norm) AS tail
    FROM rl_accepted
    WHERE reference_rl IS NOT NULL AND imm_norm IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY file_id, reference_rl ORDER BY row_no DESC) = 1
)
