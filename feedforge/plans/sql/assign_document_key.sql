SELECT file_id, row_no, imm_norm, vin_norm, ww_norm, vehicle_key AS doc_id, vehicle_key AS vehicle_id
FROM parc_accepted
WHERE vehicle_key IS NOT NULL
