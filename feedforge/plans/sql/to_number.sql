SELECT raw_cell, value, @number_text(value) AS number_text, n_cells
FROM (
    SELECT raw_cell, @number(text) AS value, sum(n)::BIGINT AS n_cells
    FROM spellings
    WHERE kind = 'number' AND raw_cell IS NOT NULL
    GROUP BY raw_cell, text
)
