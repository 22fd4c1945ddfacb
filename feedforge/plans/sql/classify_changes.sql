SELECT doc_id, sig AS doc_sig, s.doc_sig AS stored_sig,
       CASE WHEN s.doc_sig IS NULL THEN 'inserted' WHEN s.doc_sig = sig THEN 'skipped' ELSE 'updated' END AS action
FROM cp_incoming LEFT JOIN stored_contracts s USING (doc_id)
WHERE month(run_time) = 4
