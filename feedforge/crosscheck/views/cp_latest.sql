SELECT *, count(*) OVER (PARTITION BY file_id, imm_norm) AS n_rows
FROM cp_accepted
QUALIFY row_number() OVER (PARTITION BY file_id, imm_norm ORDER BY date_fin_cp DESC NULLS LAST, row_no) = 1
