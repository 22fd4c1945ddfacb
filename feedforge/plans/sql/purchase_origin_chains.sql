WITH RECURSIVE chains AS (
    SELECT num_bc, IF(origin_order_cb IS NULL, 'rooted', 'dangling') AS status, num_bc AS root_num_bc, 0 AS depth
    FROM cb_orders
    WHERE origin_order_cb IS NULL OR origin_order_cb NOT IN (SELECT num_bc FROM cb_orders)
    UNION ALL
    SELECT o.num_bc, status, root_num_bc, depth + 1 FROM cb_orders o JOIN chains c ON origin_order_cb = c.num_bc
)
SELECT num_bc, coalesce(status, 'loop') AS status, root_num_bc, depth,
       IF(depth IS NULL, NULL, sum(amount) OVER (PARTITION BY root_num_bc))::VARCHAR::DOUBLE AS chain_amount
FROM cb_orders LEFT JOIN chains USING (num_bc)
