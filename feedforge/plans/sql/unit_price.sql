SELECT file_id, row_no, mt_ht_ds, qte_ds, @number_text(price) AS prix_unitaire_ds_ds
FROM (SELECT *, mt_ht_ds / nullif(qte_ds, 0) AS price FROM fleet_typed)
