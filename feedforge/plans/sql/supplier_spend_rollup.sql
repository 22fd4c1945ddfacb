SELECT (3 - bit_count(grouping(supplier_cb, city_cb, order_month)))::INT AS level, supplier_cb, city_cb, order_month,
       count(*) AS n_orders, count(DISTINCT imm_norm) AS n_vehicles, sum(amount)::VARCHAR::DOUBLE AS amount
FROM (SELECT *, date_trunc('month', date_cb)::DATE AS order_month FROM cb_orders)
GROUP BY ROLLUP (supplier_cb, city_cb, order_month)
