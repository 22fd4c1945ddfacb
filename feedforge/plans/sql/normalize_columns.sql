WITH losses AS (
    SELECT file_id, row_no, list(column_name ORDER BY column_name) AS lost
    FROM raw_cells
    SEMI JOIN (
        FROM spellings
        WHERE feed = 'cb' AND text IS NOT NULL
          AND CASE kind WHEN 'date' THEN @date(text) IS NULL WHEN 'number' THEN @number(text) IS NULL END
    ) USING (feed, column_name, raw_cell)
    GROUP BY ALL
)
SELECT file_id, row_no, num_bc, imm_norm, date_cb, invoice_date_cb, unit_price_cb, qty_cb, brut_price_cb,
       remise_article_cb, amount_ht_cb, total_ht_cb, km_cb, invoice_total_cb, amount_devise_cb, amount_mad_cb,
       coalesce(lost, []) AS lost
FROM cb_typed LEFT JOIN losses USING (file_id, row_no)
