SELECT * EXCLUDE (file_id, modified_time, age, _id) RENAME (sig AS doc_sig) FROM parc_writes
