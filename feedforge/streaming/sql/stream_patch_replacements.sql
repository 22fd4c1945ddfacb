SELECT reference_rl, arg_max(COLUMNS(* EXCLUDE (reference_rl, age)), age)
FROM (
    SELECT reference_rl, age, file_id, imm_norm, date_rl, date_debut_rl, date_fin_rl, nbr_jours_rl, motif_rl
    FROM rl_versions
)
GROUP BY reference_rl
