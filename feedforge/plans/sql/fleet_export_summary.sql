SELECT folder_id, file_id, count(*) AS n_lines, count(DISTINCT nds_ds) AS n_orders, count(DISTINCT imm_norm) AS n_vehicles,
       min(date_ds) AS first_day, max(date_ds) AS last_day, max(mt_ht_ds) AS largest_amount
FROM fleet_accepted
GROUP BY folder_id, file_id
