SELECT *, @label(raw_cell) AS label FROM sheet_cells
