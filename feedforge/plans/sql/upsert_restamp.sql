SELECT * EXCLUDE (run_time), run_time AS created_at, run_time AS updated_at
FROM parc_documents
QUALIFY run_time = max(run_time) OVER (PARTITION BY doc_id)
