SELECT raw_cell, @spelled(text) AS value, n_cells
FROM (SELECT raw_cell, text, sum(n)::BIGINT AS n_cells FROM spellings WHERE kind = 'date' GROUP BY ALL)
WHERE text IS NOT NULL AND @number(text) IS NULL
