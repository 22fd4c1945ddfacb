WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY feed, file_id, imm_norm ORDER BY day DESC NULLS LAST) AS place
    FROM (
        SELECT 'cp' AS feed, file_id, imm_norm, date_fin_cp AS day FROM cp_accepted
        UNION ALL SELECT 'sin', file_id, imm_norm, coalesce(date_declaration, date_sin) FROM sin_accepted
    )
)
SELECT feed, file_id, sum(n)::BIGINT AS total_rows, count(*) AS kept, total_rows - kept AS dropped,
       count(*) FILTER (n_best > 1) AS tied
FROM (SELECT feed, file_id, imm_norm, count(*) AS n, count(*) FILTER (place = 1) AS n_best FROM ranked GROUP BY ALL)
GROUP BY feed, file_id
