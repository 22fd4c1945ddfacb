SELECT ref_sin, c.imm_norm, date_sin, reference_rl, (date_debut_rl - date_sin)::INT AS wait_days, nbr_jours_rl
FROM sin_current c LEFT JOIN rl_current l ON c.imm_norm = l.imm_norm AND date_debut_rl BETWEEN date_sin AND date_sin + 14
QUALIFY row_number() OVER (PARTITION BY ref_sin ORDER BY date_debut_rl, reference_rl) = 1
