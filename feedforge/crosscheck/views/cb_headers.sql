SELECT doc_id, run_time, site_cb, num_bc, type_bc_cb, imm, date_cb, code_frs_cb, supplier_cb, entity_cb, marque_cb,
       signed_cb, firm_order_cb, received_cb, origin_order_cb, closed_cb, buyer_cb, created_by_cb, ds_cb, type_ds_cb,
       client_ds_cb, km_cb, city_cb, invoice_no_cb, invoice_date_cb, invoice_supplier_no_cb, invoice_total_cb,
       avoir_no_cb, amount_devise_cb, devise_cb, amount_mad_cb
FROM cb_incoming
