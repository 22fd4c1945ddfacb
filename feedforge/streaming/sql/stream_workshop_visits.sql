WITH work AS (
    SELECT DISTINCT imm_norm, date_ds, nds_ds
    FROM ds_accepted
    WHERE imm_norm IS NOT NULL AND date_ds IS NOT NULL AND nds_ds IS NOT NULL
), starts AS (
    SELECT DISTINCT imm_norm, date_ds AS first_day
    FROM work a ANTI JOIN work b ON a.imm_norm = b.imm_norm AND b.date_ds BETWEEN a.date_ds - 3 AND a.date_ds - 1
)
SELECT w.imm_norm, first_day, max(date_ds) AS last_day, count(DISTINCT nds_ds) AS n_orders
FROM work w ASOF JOIN starts s ON w.imm_norm = s.imm_norm AND date_ds >= first_day
GROUP BY ALL
