SELECT imm_norm, list_sort(list(DISTINCT translate(regexp_replace(imm, '[^\pL\p{Nd}]', '', 'g'),
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'))) AS full_plates,
       count(DISTINCT vin_norm) AS n_vins, count(*) AS n_rows
FROM parc_accepted
WHERE imm_norm IS NOT NULL
GROUP BY imm_norm
HAVING len(full_plates) > 1 OR n_vins > 1
