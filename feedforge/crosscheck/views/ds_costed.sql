SELECT *, @number(prix_unitaire_ds_ds) AS price, @number(qte_ds) * price AS line_cost FROM ds_current
