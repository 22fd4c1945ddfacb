SELECT imm_norm, ref_sin, reference_rl, min(date_debut_rl - date_sin)::INT AS wait_days
FROM sin_accepted JOIN rl_accepted USING (imm_norm)
WHERE ref_sin IS NOT NULL AND reference_rl IS NOT NULL AND date_debut_rl BETWEEN date_sin AND date_sin + 14
GROUP BY ALL
