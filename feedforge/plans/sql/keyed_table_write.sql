SELECT * EXCLUDE (run_time), min(run_time) OVER (PARTITION BY doc_id) AS created_at, run_time AS updated_at
FROM parc_documents
QUALIFY month(run_time) = 7
