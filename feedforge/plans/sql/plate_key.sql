SELECT raw_cell, lower(@alphanumeric(text)) AS value, sum(n)::BIGINT AS n_cells
FROM spellings
WHERE column_name IN ('imm', 'ww') AND raw_cell IS NOT NULL
GROUP BY raw_cell, text
