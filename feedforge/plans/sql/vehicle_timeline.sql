SELECT *, row_number() OVER plate AS seq, (event_date - lag(event_date) OVER plate)::INT AS days_since_previous
FROM (
    SELECT 'ds' AS feed, nds_ds AS record_key, imm_norm, date_ds AS event_date FROM ds_orders
    UNION ALL SELECT 'fleet', nds_ds, imm_norm, date_ds FROM fleet_orders
    UNION ALL SELECT 'cb', num_bc, imm_norm, date_cb FROM cb_orders
    UNION ALL SELECT 'rl', reference_rl, imm_norm, date_debut_rl FROM rl_current
    UNION ALL SELECT 'sin', ref_sin, imm_norm, date_sin FROM sin_current
)
WHERE imm_norm IS NOT NULL AND event_date IS NOT NULL
WINDOW plate AS (PARTITION BY imm_norm ORDER BY event_date, feed, record_key)
