SELECT doc_id, imm_norm, date_fin_cp, first_value(doc_id) OVER ranked AS kept_doc_id,
       count(*) OVER (PARTITION BY imm_norm) AS n_stored
FROM stored_contracts
WHERE imm_norm <> ''
WINDOW ranked AS (PARTITION BY imm_norm ORDER BY @stored_date(date_fin_cp) DESC NULLS LAST, doc_id)
QUALIFY row_number() OVER ranked > 1
