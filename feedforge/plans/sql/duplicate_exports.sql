WITH contents AS (
    SELECT feed, file_id, count(*) AS n_rows, sha256(string_agg(cells ORDER BY cells)) AS content
    FROM (
        SELECT feed, file_id, to_json(list(raw_cell ORDER BY column_name))::VARCHAR AS cells
        FROM raw_cells JOIN feed_columns USING (feed, column_name)
        GROUP BY feed, file_id, row_no
    )
    GROUP BY ALL
), files AS (
    SELECT *, min(age) OVER equals AS original_age, arg_min(file_id, age) OVER equals AS original_file_id
    FROM contents JOIN accepted_files USING (feed, file_id)
    WINDOW equals AS (PARTITION BY feed, content)
)
SELECT feed, file_id, original_file_id, n_rows, EXISTS (
    FROM files o
    WHERE o.feed = f.feed AND o.folder_id = f.folder_id AND o.content <> f.content
      AND o.age > f.original_age AND o.age < f.age
) AS rolls_back
FROM files f
WHERE age > original_age
