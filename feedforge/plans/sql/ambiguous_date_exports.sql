WITH numbered AS (
    SELECT *, regexp_extract(text, '^(\d+)[-./](\d+)[-./]', 1) AS one, regexp_extract(text, '^(\d+)[-./](\d+)', 2) AS two
    FROM spellings
    WHERE kind = 'date' AND @date(text) IS NOT NULL AND length(one) IN (1, 2)
)
SELECT feed, file_id, count(*) FILTER (one::INT > 12) AS n_day_first, count(*) FILTER (two::INT > 12) AS n_month_first,
       count(*) FILTER (greatest(one::INT, two::INT) <= 12 AND one::INT <> two::INT) AS n_ambiguous
FROM raw_cells JOIN numbered USING (feed, column_name, raw_cell) SEMI JOIN accepted_files USING (feed, file_id)
GROUP BY feed, file_id
HAVING n_month_first > 0
