SELECT raw_cell, @date(text) AS value, @number(text) IS NOT NULL AS is_serial, n_cells
FROM (SELECT raw_cell, text, sum(n)::BIGINT AS n_cells FROM spellings WHERE kind = 'date' GROUP BY ALL)
WHERE raw_cell IS NOT NULL
