SELECT num_bc, code_frs_cb, invoice_key,
       first_value(num_bc) OVER (PARTITION BY code_frs_cb, invoice_key ORDER BY date_cb NULLS LAST, num_bc) AS first_num_bc,
       count(*) OVER (PARTITION BY code_frs_cb, invoice_key) AS n_orders, invoice_total_cb
FROM (SELECT *, upper(@alphanumeric(invoice_supplier_no_cb)) AS invoice_key FROM cb_orders)
WHERE code_frs_cb IS NOT NULL AND invoice_key IS NOT NULL
QUALIFY n_orders > 1
