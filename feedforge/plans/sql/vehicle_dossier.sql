WITH services AS (
    SELECT imm_norm, count(*) AS n_ds, max(date_ds) AS last_ds FROM ds_orders GROUP BY ALL
), fleet AS (
    SELECT imm_norm, count(*) AS n_fleet, max(date_ds) AS last_fleet FROM fleet_orders GROUP BY ALL
), purchases AS (
    SELECT imm_norm, sum(amount)::VARCHAR::DOUBLE AS purchase_amount FROM cb_orders GROUP BY ALL
), contracts AS (
    SELECT imm_norm, client, date_fin_cp
    FROM cp_current
    QUALIFY row_number() OVER (PARTITION BY imm_norm ORDER BY date_fin_cp DESC NULLS LAST, row_no) = 1
)
SELECT imm_norm, listed IS NOT NULL AS in_register, modele, etat_vehicule, client, date_fin_cp,
       coalesce(n_ds, 0) AS n_service_orders, coalesce(n_fleet, 0) AS n_fleet_orders,
       greatest(last_ds, last_fleet) AS last_service, purchase_amount,
       coalesce(n_rl, 0) AS n_loans, coalesce(n_sin, 0) AS n_claims
FROM services
FULL JOIN fleet USING (imm_norm)
FULL JOIN purchases USING (imm_norm)
FULL JOIN contracts USING (imm_norm)
FULL JOIN (SELECT imm_norm, true AS listed, modele, etat_vehicule FROM parc_current) USING (imm_norm)
FULL JOIN (SELECT imm_norm, count(*) AS n_rl FROM rl_current GROUP BY ALL) USING (imm_norm)
FULL JOIN (SELECT imm_norm, count(*) AS n_sin FROM sin_current GROUP BY ALL) USING (imm_norm)
WHERE imm_norm IS NOT NULL
