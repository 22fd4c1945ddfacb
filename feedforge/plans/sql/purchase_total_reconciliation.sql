SELECT num_bc, arg_min(total_ht_cb, row_no) AS stated_total, @sum(amount_ht_cb) AS line_sum, @sum(plateless) AS plateless_sum,
       count(*) AS n_lines, count(*) - count(amount_ht_cb) AS n_unreadable, count(DISTINCT imm_norm) AS n_plates,
       CASE WHEN stated_total IS NULL THEN 'no_total' WHEN line_sum IS NULL THEN 'no_amounts'
            WHEN abs(stated_total - line_sum) < 0.005 THEN 'match' ELSE 'mismatch' END AS status
FROM (SELECT *, IF(imm_norm IS NULL, amount_ht_cb, NULL) AS plateless FROM cb_current)
GROUP BY num_bc
