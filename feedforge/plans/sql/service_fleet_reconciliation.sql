SELECT nds_ds, CASE WHEN f.nds_ds IS NULL THEN 'ds' WHEN s.nds_ds IS NULL THEN 'fleet' ELSE 'both' END AS source,
       cost AS service_cost, billed AS fleet_amount, s.imm_norm = f.imm_norm AS same_plate,
       IF(source = 'both', list_sort(list_filter(s.codes, lambda code: NOT list_contains(f.codes, code))), NULL) AS only_in_ds,
       IF(source = 'both', list_sort(list_filter(f.codes, lambda code: NOT list_contains(s.codes, code))), NULL) AS only_in_fleet
FROM ds_orders s FULL JOIN fleet_orders f USING (nds_ds)
