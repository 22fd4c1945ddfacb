SELECT file_id, row_no, (generate_subscripts(cells, 1) - 1)::INT AS position, unnest(cells) AS raw_cell FROM sheet_rows
