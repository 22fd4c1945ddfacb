SELECT imm_norm AS doc_id, file_id, row_no, age, unnest(signed), sha256(@json(signed)) AS sig
FROM (
    SELECT *, struct_pack(ref_sin, date_sin, imm, interlocuteur_client, tel_client, conducteur, tel_conducteur,
                          documents_de_bases, lieu_accident, statut_declaration, date_declaration, statut_sinistre,
                          epave, imm_norm, vehicle_id := imm_norm) AS signed
    FROM sin_latest
    WHERE imm_norm IS NOT NULL
)
