SELECT file_id, row_no, vehicle_key, date_debut_cp, covered_until, IF(date_debut_cp <= covered_until, 'overlap', 'gap') AS kind,
       IF(kind = 'gap', date_debut_cp - covered_until - 1, least(date_fin_cp, covered_until) - date_debut_cp + 1)::INT AS days
FROM (
    SELECT *, max(date_fin_cp) OVER (PARTITION BY vehicle_key ORDER BY date_debut_cp, date_fin_cp, row_no
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS covered_until
    FROM cp_current
    WHERE date_debut_cp <= date_fin_cp
)
WHERE date_debut_cp <> covered_until + 1
