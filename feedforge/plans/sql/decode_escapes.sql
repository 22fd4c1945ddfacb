SELECT raw_cell, text AS value, sum(n)::BIGINT AS n_cells
FROM spellings
WHERE column_name = 'description_ds' AND raw_cell IS NOT NULL
GROUP BY raw_cell, text
