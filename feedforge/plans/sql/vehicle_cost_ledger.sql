WITH usable AS (
    FROM (
        SELECT 'ds' AS feed, nds_ds AS work, imm_norm, date_ds AS booked_on, cost AS total FROM ds_orders
        UNION ALL SELECT 'fleet', nds_ds, imm_norm, date_ds, billed FROM fleet_orders
        UNION ALL SELECT 'cb', ds_cb, imm_norm, date_cb, amount::VARCHAR::DOUBLE FROM cb_orders
    )
    WHERE imm_norm IS NOT NULL AND booked_on IS NOT NULL AND total IS NOT NULL
), booked AS (
    SELECT imm_norm, date_trunc('month', booked_on)::DATE AS cost_month, IF(feed = 'ds', total, 0) AS in_ds,
           IF(feed = 'fleet', total, 0) AS in_fleet, IF(feed = 'cb', total, 0) AS in_cb
    FROM usable own
    WHERE NOT EXISTS (
        FROM usable better
        WHERE better.work = own.work AND (own.feed = 'ds' AND better.feed = 'fleet' OR own.feed = 'cb' AND better.feed <> 'cb')
    )
), monthly AS (
    SELECT imm_norm, cost_month, count(*) AS n_orders, coalesce(@sum(in_ds), 0) AS service_cost,
           coalesce(@sum(in_fleet), 0) AS fleet_cost, coalesce(@sum(in_cb), 0) AS purchase_cost,
           service_cost + fleet_cost + purchase_cost AS total_cost
    FROM booked
    GROUP BY imm_norm, cost_month
)
SELECT *, sum(total_cost) OVER (PARTITION BY imm_norm ORDER BY cost_month RANGE INTERVAL 11 MONTH PRECEDING) AS trailing_cost
FROM monthly
