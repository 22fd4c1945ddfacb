WITH patched AS (
    SELECT doc_id, arg_max(COLUMNS(* EXCLUDE (doc_id, file_id, row_no, age, imm_norm, vehicle_id, sig)), age),
           count(*) AS n_versions, max(age) AS newest
    FROM sin_versions
    GROUP BY doc_id
), filled AS (
    SELECT doc_id, name, max(age) AS age
    FROM (SELECT age, COLUMNS(* EXCLUDE (file_id, row_no, age, imm_norm, vehicle_id, sig))::VARCHAR FROM sin_versions)
    UNPIVOT (value FOR name IN (COLUMNS(* EXCLUDE (doc_id, age))))
    GROUP BY ALL
)
SELECT * EXCLUDE (newest),
       coalesce((SELECT list(name ORDER BY name) FROM filled f WHERE f.doc_id = p.doc_id AND age < newest), []) AS carried_over
FROM patched p
