SELECT feed, file_id, column_name, position, n_matches, required, (
    SELECT first(raw_cell ORDER BY levenshtein(label, b.wanted), h.position)
    FROM header_cells h ANTI JOIN feed_columns c ON c.feed = h.feed AND c.wanted = label
    WHERE h.feed = b.feed AND h.file_id = b.file_id AND b.position IS NULL AND label <> ''
      AND levenshtein(label, b.wanted) <= 2
) AS suggested_label
FROM column_bindings b
