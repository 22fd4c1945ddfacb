SELECT nds_ds, arg_min(imm_norm, row_no) AS imm_norm, max(date_ds) AS date_ds, arg_min(@number(km_ds), row_no) AS km,
       @sum(mt_ht_ds) AS billed, list_distinct(list(code_art)) AS codes
FROM fleet_current
GROUP BY nds_ds
