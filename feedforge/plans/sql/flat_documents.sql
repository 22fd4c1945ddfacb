SELECT * EXCLUDE (file_id, row_no, age, sig), sig AS doc_sig, row_no, file_id FROM rl_versions
