SELECT *, coalesce(date_declaration, date_sin) AS claim_date, count(*) OVER (PARTITION BY file_id, imm_norm) AS n_rows
FROM sin_accepted
QUALIFY row_number() OVER (PARTITION BY file_id, imm_norm ORDER BY claim_date DESC NULLS LAST, row_no) = 1
