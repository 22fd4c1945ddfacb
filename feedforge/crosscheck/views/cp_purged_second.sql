FROM cp_after_first
QUALIFY coalesce(imm_norm, '') = ''
     OR row_number() OVER (PARTITION BY imm_norm ORDER BY @stored_date(date_fin_cp) DESC NULLS LAST, doc_id) = 1
