SELECT file_id, row_no, nds_ds, imm_norm, ww_norm FROM ds_accepted WHERE vehicle_key IS NOT NULL
