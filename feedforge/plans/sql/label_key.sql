SELECT raw_cell, label AS value, count(*) AS n_cells FROM sheet_labels WHERE raw_cell IS NOT NULL GROUP BY ALL
