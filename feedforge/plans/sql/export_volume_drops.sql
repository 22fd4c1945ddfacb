SELECT feed, folder_id, file_id, coalesce(n, 0) AS n_rows, lag(file_id) OVER folder AS previous_file_id,
       lag(coalesce(n, 0)) OVER folder AS previous_rows
FROM accepted_files
LEFT JOIN (SELECT feed, file_id, count(DISTINCT row_no) AS n FROM raw_cells GROUP BY ALL) USING (feed, file_id)
WINDOW folder AS (PARTITION BY feed, folder_id ORDER BY age)
QUALIFY n_rows < 0.8 * previous_rows
