SELECT doc_id, arg_max(COLUMNS(* EXCLUDE (doc_id, file_id, row_no, age, sig, run_time)), run_time),
       arg_max(sig, run_time) AS doc_sig, max(run_time) AS created_at, max(run_time) AS updated_at
FROM sin_writes
GROUP BY doc_id
