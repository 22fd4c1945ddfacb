SELECT num_bc, @number_text(total) AS total_ht_cb, is_stated
FROM (
    SELECT num_bc, coalesce(total_ht_cb, nullif(amount, 0)::VARCHAR::DOUBLE) AS total, total_ht_cb IS NOT NULL AS is_stated
    FROM cb_orders
)
