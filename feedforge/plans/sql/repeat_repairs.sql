SELECT nds_ds, code_art, imm_norm, lag(nds_ds) OVER uses AS previous_nds_ds, lag(supplier) OVER uses AS previous_supplier,
       (date_ds - lag(date_ds) OVER uses)::INT AS days
FROM (SELECT *, unnest(codes) AS code_art FROM ds_orders WHERE imm_norm IS NOT NULL AND date_ds IS NOT NULL)
WINDOW uses AS (PARTITION BY imm_norm, code_art ORDER BY date_ds, nds_ds)
QUALIFY days <= 30
