SELECT num_bc, @exact_sum(amount_ht_cb) AS amount, arg_min(COLUMNS(* EXCLUDE (num_bc)), row_no)
FROM cb_current
GROUP BY num_bc
