SELECT doc_id, arg_max(COLUMNS(* EXCLUDE (doc_id, run_time)), run_time),
       max(run_time) AS created_at, max(run_time) AS updated_at
FROM parc_documents
GROUP BY doc_id
