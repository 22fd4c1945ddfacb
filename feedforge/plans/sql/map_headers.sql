FROM staged_cells WHERE value IS NOT NULL
