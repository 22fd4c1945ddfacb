SELECT imm_norm, file_id, row_no, ref_sin, claim_date, statut_sinistre, epave
FROM sin_latest
WHERE imm_norm IS NOT NULL
QUALIFY age = max(age) OVER (PARTITION BY imm_norm)
