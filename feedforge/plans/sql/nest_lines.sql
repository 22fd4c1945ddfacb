SELECT doc_id, file_id, coalesce(imm_norm, ww_norm) AS vehicle_id, date_event, n_lines, sig AS lines_sig
FROM ds_versions
QUALIFY age = max(age) OVER (PARTITION BY doc_id)
