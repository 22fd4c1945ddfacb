FROM (
    SELECT 'ds' AS feed, * FROM service_lines
    UNION ALL BY NAME SELECT 'fleet' AS feed, * FROM fleet_lines
    UNION ALL BY NAME SELECT 'cb' AS feed, * FROM purchase_lines
    UNION ALL BY NAME SELECT 'cp' AS feed, * FROM contract_rows
    UNION ALL BY NAME SELECT 'parc' AS feed, * FROM register_rows
    UNION ALL BY NAME SELECT 'rl' AS feed, * FROM replacement_rows
    UNION ALL BY NAME SELECT 'sin' AS feed, * FROM claim_rows
) UNPIVOT INCLUDE NULLS (raw_cell FOR column_name IN (COLUMNS(* EXCLUDE (feed, file_id, row_no))))
