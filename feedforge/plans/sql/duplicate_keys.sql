SELECT imm_norm, count(*) AS n_stored FROM stored_contracts WHERE imm_norm <> '' GROUP BY imm_norm HAVING count(*) > 1
