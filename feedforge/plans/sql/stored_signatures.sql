SELECT doc_id, doc_sig FROM stored_contracts WHERE doc_id IN (SELECT doc_id FROM cp_incoming WHERE month(run_time) = 4)
