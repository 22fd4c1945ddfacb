SELECT * REPLACE (
           @number_text(unit_price_cb) AS unit_price_cb, @number_text(qty_cb) AS qty_cb,
           @number_text(brut_price_cb) AS brut_price_cb, @number_text(remise_article_cb) AS remise_article_cb,
           @number_text(amount_ht_cb) AS amount_ht_cb, @number_text(total_ht_cb) AS total_ht_cb,
           @number_text(km_cb) AS km_cb, @number_text(invoice_total_cb) AS invoice_total_cb,
           @number_text(amount_devise_cb) AS amount_devise_cb, @number_text(amount_mad_cb) AS amount_mad_cb),
       amount_ht_cb AS amount
FROM cb_accepted
WHERE num_bc IS NOT NULL AND imm_norm IS NOT NULL
