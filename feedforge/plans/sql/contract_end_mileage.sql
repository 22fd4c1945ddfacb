SELECT imm_norm, date_fin_cp, count(*) AS n_readings, regr_slope(km, date_ds - date_fin_cp) AS km_per_day,
       regr_intercept(km, date_ds - date_fin_cp) AS projected_km
FROM ds_orders JOIN (SELECT imm_norm, max(date_fin_cp) AS date_fin_cp FROM cp_current GROUP BY ALL) USING (imm_norm)
WHERE date_ds IS NOT NULL AND km > 0 AND date_fin_cp >= DATE '2025-07-01'
GROUP BY imm_norm, date_fin_cp
HAVING count(DISTINCT date_ds) > 1
