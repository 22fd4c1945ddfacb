SELECT *, CASE WHEN km < previous_km THEN 'backwards' WHEN km - previous_km > 1000 * greatest(days, 1) THEN 'jump' END AS kind
FROM (
    SELECT feed, nds_ds, imm_norm, date_ds, km, lag(km) OVER plate AS previous_km,
           (date_ds - lag(date_ds) OVER plate)::INT AS days
    FROM (SELECT 'ds' AS feed, * FROM ds_orders UNION ALL BY NAME SELECT 'fleet' AS feed, * FROM fleet_orders)
    WHERE imm_norm IS NOT NULL AND date_ds IS NOT NULL AND km IS NOT NULL
    WINDOW plate AS (PARTITION BY imm_norm ORDER BY date_ds, km, feed, nds_ds)
)
WHERE kind IS NOT NULL
