WITH written AS (
    SELECT 'ds' AS feed, run_time, doc_id, sig, [@json(line) FOR line IN line_list] AS texts FROM ds_writes
    UNION ALL SELECT 'fleet', run_time, doc_id, sig, [@json(line) FOR line IN line_list] FROM fleet_writes
    UNION ALL SELECT 'cb', run_time, doc_id, sig, [@json(line) FOR line IN line_list] FROM cb_writes
)
SELECT feed, run_time, doc_id, generate_subscripts(texts, 1)::INT AS line_no,
       IF(earlier IS NULL, 'insert', 'update') AS operation, coalesce(earlier, 0)::INT AS n_before, sig AS signature,
       unnest(texts) AS line_json
FROM (SELECT *, lag(len(texts)) OVER (PARTITION BY feed, doc_id ORDER BY run_time) AS earlier FROM written)
