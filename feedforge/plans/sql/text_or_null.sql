SELECT raw_cell, @strip(raw_cell) AS value, sum(n)::BIGINT AS n_cells
FROM spellings
WHERE column_name IN ('client', 'client_ds_cb', 'fournisseur_ds', 'supplier_cb') AND raw_cell IS NOT NULL
GROUP BY raw_cell
