SELECT num_bc, count(*) AS n_lines, @sum(amount_ht_cb) AS amount_ht_sum_cb FROM cb_current GROUP BY num_bc
