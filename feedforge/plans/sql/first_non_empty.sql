SELECT num_bc, imm_norm, date_cb, code_frs_cb, supplier_cb, city_cb, invoice_no_cb FROM cb_orders
