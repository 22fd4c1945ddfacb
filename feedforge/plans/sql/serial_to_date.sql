SELECT raw_cell, serial, @serial(serial) AS value, n_cells
FROM (
    SELECT raw_cell, @number(text) AS serial, sum(n)::BIGINT AS n_cells
    FROM spellings
    WHERE kind = 'date'
    GROUP BY raw_cell, text
)
WHERE serial IS NOT NULL
