WITH history AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS n_seen
    FROM ds_versions
    QUALIFY sig IS DISTINCT FROM lag(sig) OVER (PARTITION BY doc_id ORDER BY age)
)
SELECT doc_id, file_id, coalesce(imm_norm, ww_norm) AS vehicle_id, n_lines, sig AS lines_sig,
       min(modified_time) OVER document AS created_at, modified_time AS updated_at,
       count(*) OVER document - 1 AS n_updated, n_seen - count(*) OVER document AS n_skipped
FROM history
WINDOW document AS (PARTITION BY doc_id)
QUALIFY age = max(age) OVER document
