WITH every_row(feed, file_id, row_no, number, vehicle_key) AS (
    SELECT 'ds', file_id, row_no, nds_ds, vehicle_key FROM ds_typed
    UNION ALL SELECT 'fleet', file_id, row_no, nds_ds, imm_norm FROM fleet_typed
    UNION ALL SELECT 'cb', file_id, row_no, num_bc, imm_norm FROM cb_typed
    UNION ALL SELECT 'cp', file_id, row_no, '', vehicle_key FROM cp_typed
    UNION ALL SELECT 'parc', file_id, row_no, '', vehicle_key FROM parc_typed
    UNION ALL SELECT 'rl', file_id, row_no, reference_rl, imm_norm FROM rl_typed
    UNION ALL SELECT 'sin', file_id, row_no, '', imm_norm FROM sin_typed
)
SELECT feed, file_id, row_no,
       CASE WHEN age IS NULL THEN 'file' WHEN number IS NULL THEN 'no_key' WHEN vehicle_key IS NULL THEN 'no_vehicle' END AS reason,
       raw_cell AS raw_imm
FROM every_row JOIN raw_cells USING (feed, file_id, row_no) LEFT JOIN accepted_files USING (feed, file_id)
WHERE column_name = 'imm' AND reason IS NOT NULL
