WITH states AS (
    SELECT step, doc_id, struct_pack(imm, vin, ww, client, date_debut_cp, modele_long, date_fin_cp, imm_norm, vin_norm,
                                     ww_norm, doc_sig, remark, created_at, updated_at) AS document
    FROM (
        SELECT 0 AS step, * REPLACE (make_timestamp(epoch_us(created_at)) AS created_at,
                                     make_timestamp(epoch_us(updated_at)) AS updated_at)
        FROM stored_contracts
        UNION ALL BY NAME SELECT 1 AS step, * FROM cp_after_first
        UNION ALL BY NAME SELECT 2 AS step, * FROM cp_after_second
    )
)
SELECT [TIMESTAMP '2025-04-01', TIMESTAMP '2025-07-01'][step] AS run_time, doc_id,
       CASE WHEN earlier IS NULL THEN 'insert' WHEN document IS NULL THEN 'delete' ELSE 'update' END AS operation, document.*
FROM (SELECT step + 1 AS step, doc_id, document AS earlier FROM states) FULL JOIN states USING (step, doc_id)
WHERE step IN (1, 2) AND earlier IS DISTINCT FROM document
