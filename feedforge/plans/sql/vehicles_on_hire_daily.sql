WITH hired AS (
    SELECT DISTINCT vehicle_key, unnest(generate_series(date_debut_cp, date_fin_cp, INTERVAL 1 DAY)) AS day
    FROM cp_current
    WHERE date_debut_cp <= date_fin_cp
), replaced AS (
    SELECT DISTINCT vehicle_key, unnest(generate_series(date_debut_rl, date_fin_rl, INTERVAL 1 DAY)) AS day, true AS is_replaced
    FROM rl_current
    WHERE date_debut_rl <= date_fin_rl
)
SELECT day::DATE AS hire_date, count(vehicle_key) AS n_on_hire, count(is_replaced) AS n_replaced
FROM (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS day FROM hired)
LEFT JOIN (hired LEFT JOIN replaced USING (vehicle_key, day)) USING (day)
GROUP BY day
