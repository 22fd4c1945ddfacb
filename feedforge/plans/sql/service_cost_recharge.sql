SELECT nds_ds, o.imm_norm, date_ds, cost, count(row_no) OVER (PARTITION BY nds_ds) AS n_covering, client, date_debut_cp
FROM ds_orders o
LEFT JOIN cp_current c ON c.imm_norm = o.imm_norm AND date_ds BETWEEN date_debut_cp AND coalesce(date_fin_cp, DATE '9999-12-31')
QUALIFY row_number() OVER (PARTITION BY nds_ds ORDER BY date_debut_cp DESC, row_no) = 1
