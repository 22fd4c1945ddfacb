SELECT * EXCLUDE (file_id, row_no, age, sig, run_time), sig AS doc_sig, run_time AS created_at, run_time AS updated_at
FROM cp_incoming
