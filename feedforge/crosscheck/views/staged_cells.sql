SELECT feed, file_id, row_no, column_name, @clean(raw_cell) AS value
FROM sheet_cells JOIN column_bindings USING (file_id, position)
WHERE row_no > header_row
