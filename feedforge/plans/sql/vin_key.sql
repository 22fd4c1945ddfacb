SELECT raw_cell, upper(@alphanumeric(text)) AS value, sum(n)::BIGINT AS n_cells
FROM spellings
WHERE column_name = 'vin' AND raw_cell IS NOT NULL
GROUP BY raw_cell, text
