SELECT *, @json(line_list) AS lines, sha256(lines) AS sig
FROM (
    SELECT num_bc AS doc_id, file_id, count(*)::INT AS n_lines, @sum(amount) AS amount_ht_sum_cb,
           arg_min(COLUMNS(* EXCLUDE (file_id)), row_no),
           list(struct_pack(cat_article_cb, code_article_cb, description_article_cb, nature_article_cb,
                            sous_nature_article_cb, marque_cb, unit_price_cb, qty_cb, brut_price_cb,
                            remise_article_cb, amount_ht_cb, total_ht_cb)
                ORDER BY coalesce(code_article_cb, ''), coalesce(description_article_cb, ''), coalesce(qty_cb, ''),
                         coalesce(unit_price_cb, ''), row_no) AS line_list
    FROM cb_texts
    GROUP BY num_bc, file_id
)
