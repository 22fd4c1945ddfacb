SELECT doc_id, arg_max(COLUMNS(* EXCLUDE (doc_id, step)), step)
FROM (
    SELECT *, 0 AS step FROM cp_purged_second
    UNION ALL BY NAME
    SELECT *, 1 AS step FROM cp_batches ANTI JOIN cp_purged_second USING (doc_id, doc_sig) WHERE month(updated_at) = 7
)
GROUP BY doc_id
