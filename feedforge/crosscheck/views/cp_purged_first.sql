SELECT * REPLACE (make_timestamp(epoch_us(created_at)) AS created_at, make_timestamp(epoch_us(updated_at)) AS updated_at)
FROM stored_contracts
QUALIFY coalesce(imm_norm, '') = ''
     OR row_number() OVER (PARTITION BY imm_norm ORDER BY @stored_date(date_fin_cp) DESC NULLS LAST, doc_id) = 1
