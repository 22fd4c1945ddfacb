SELECT num_bc, ds_cb,
       CASE WHEN ds_cb IS NULL THEN 'no_reference' WHEN nds_ds IS NULL THEN 'unknown_order'
            WHEN p.imm_norm IS NULL OR s.imm_norm IS NULL THEN 'no_plate'
            WHEN p.imm_norm <> s.imm_norm THEN 'other_plate' ELSE 'matched' END AS status,
       (date_cb - date_ds)::INT AS lag_days
FROM cb_orders p LEFT JOIN ds_orders s ON nds_ds = ds_cb
