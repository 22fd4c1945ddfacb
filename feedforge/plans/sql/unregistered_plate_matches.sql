SELECT u.imm_norm, n_rows, count(r.imm_norm) AS n_candidates, min(r.imm_norm) AS suggestion
FROM (
    SELECT imm_norm, count(*) AS n_rows
    FROM ds_current ANTI JOIN parc_current USING (imm_norm)
    WHERE imm_norm IS NOT NULL
    GROUP BY ALL
) u
LEFT JOIN parc_current r ON levenshtein(u.imm_norm, r.imm_norm) = 1
GROUP BY ALL
