SELECT h.* EXCLUDE (run_time), imm_norm, coalesce(total_ht_cb, nullif(@number_text(amount_ht_sum_cb), '0')) AS total_ht_cb,
       amount_ht_sum_cb, n_lines, sig AS doc_sig, min(run_time) OVER document AS created_at, run_time AS updated_at
FROM cb_writes JOIN cb_headers h USING (doc_id, run_time)
WINDOW document AS (PARTITION BY doc_id)
QUALIFY run_time = max(run_time) OVER document
