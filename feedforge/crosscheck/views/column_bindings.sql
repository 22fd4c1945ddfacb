SELECT f.feed, f.file_id, header_row, column_name, wanted, required, max(position) AS position,
       count(position)::INT AS n_matches
FROM accepted_files f
JOIN feed_columns c USING (feed)
LEFT JOIN header_cells h ON h.feed = f.feed AND h.file_id = f.file_id AND label = wanted
WHERE f.file_id IN (SELECT file_id FROM sheet_rows)
GROUP BY ALL
