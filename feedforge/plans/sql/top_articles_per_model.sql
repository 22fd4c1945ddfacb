SELECT modele, row_number() OVER (PARTITION BY modele ORDER BY total_cost DESC NULLS LAST, code_art)::INT AS place,
       code_art, total_cost, n_vehicles
FROM (
    SELECT modele, code_art, @sum(line_cost) AS total_cost, count(DISTINCT imm_norm) AS n_vehicles
    FROM ds_costed JOIN parc_current USING (imm_norm)
    WHERE modele IS NOT NULL AND code_art IS NOT NULL AND line_cost IS NOT NULL
    GROUP BY modele, code_art
)
QUALIFY place <= 5
