WITH fields AS (
    FROM (SELECT run_time, sig, COLUMNS(h.* EXCLUDE (run_time))::VARCHAR FROM cb_headers h JOIN cb_incoming USING (doc_id, run_time))
    UNPIVOT INCLUDE NULLS (value FOR field_name IN (COLUMNS(* EXCLUDE (doc_id, run_time, sig))))
)
SELECT doc_id, field_name, a.value AS old_value, b.value AS new_value
FROM fields a JOIN fields b USING (doc_id, sig, field_name)
WHERE a.run_time < b.run_time AND a.value IS DISTINCT FROM b.value
