SELECT nds_ds, file_id, arg_min(imm_norm, row_no) AS imm_norm, max(date_ds) AS date_ds,
       arg_min(@number(km_ds), row_no) AS km, arg_min(fournisseur_ds, row_no) AS supplier, @sum(line_cost) AS cost,
       list_distinct(list(code_art)) AS codes
FROM ds_costed
GROUP BY nds_ds, file_id
