WITH members AS (
    SELECT reference_rl AS doc_id, list_filter([
        '"_id":' || @json(reference_rl), '"reference_rl":' || @json(reference_rl), '"date_rl":' || @json(date_rl),
        '"imm":' || @json(imm), '"date_debut_rl":' || @json(date_debut_rl), '"date_fin_rl":' || @json(date_fin_rl),
        '"nbr_jours_rl":' || @number_text(nbr_jours_rl), '"motif_rl":' || @json(motif_rl),
        '"imm_norm":' || @json(imm_norm), '"vehicle_id":' || @json(imm_norm)
    ], lambda member: member IS NOT NULL) AS present
    FROM rl_current
    WHERE imm_norm IS NOT NULL
)
SELECT doc_id, '{' || array_to_string(present, ',') || '}' AS doc_json, len(present)::INT AS n_fields FROM members
