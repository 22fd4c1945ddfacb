SELECT doc_id, s.doc_id IS NOT NULL AND doc_id NOT IN (SELECT doc_id FROM cp_purged_second) AS would_purge,
       doc_sig AS stored_sig, sig AS incoming_sig,
       CASE WHEN sig IS NULL THEN NULL
            WHEN doc_sig IS NULL OR doc_id NOT IN (SELECT doc_id FROM cp_purged_second) THEN 'inserted'
            WHEN doc_sig = sig THEN 'skipped' ELSE 'updated' END AS action
FROM cp_after_first s FULL JOIN (FROM cp_incoming WHERE month(run_time) = 7) USING (doc_id)
WHERE sig IS NOT NULL OR doc_id NOT IN (SELECT doc_id FROM cp_purged_second)
