WITH months AS (
    SELECT make_timestamp(2025, month, 1, 0, 0, 0) AS run_time FROM range(2, 9) t(month)
), chosen AS (
    SELECT run_time, arg_max(file_id, age) AS file_id
    FROM accepted_files JOIN months ON modified_time < run_time
    WHERE feed = 'parc'
    GROUP BY run_time, folder_id
), compared AS (
    SELECT *, lag(sig) OVER (PARTITION BY doc_id ORDER BY run_time) AS stored_sig
    FROM (SELECT run_time, doc_id, arg_max(sig, age) AS sig FROM parc_versions JOIN chosen USING (file_id) GROUP BY ALL)
)
SELECT *, sum(inserted) OVER (ORDER BY run_time)::BIGINT AS stored
FROM (
    SELECT run_time, count(sig) - count(stored_sig) AS inserted, count(*) FILTER (sig <> stored_sig) AS updated,
           count(*) FILTER (sig = stored_sig) AS skipped
    FROM months LEFT JOIN compared USING (run_time)
    GROUP BY run_time
)
