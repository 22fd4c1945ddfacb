SELECT nds_ds, date_ds::TIMESTAMP AS date_event FROM ds_orders
