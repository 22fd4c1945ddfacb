SELECT doc_id, doc_id AS ds_no, doc_id AS nds_ds, imm_norm AS vehicle_id, imm_norm, ww_norm,
       date_event, n_lines, sig AS lines_sig, min(run_time) OVER document AS created_at, run_time AS updated_at
FROM fleet_writes
WINDOW document AS (PARTITION BY doc_id)
QUALIFY run_time = max(run_time) OVER document
