SELECT file_id, row_no, date_ds::VARCHAR AS date_ds, description_ds, designation_article_ds,
       NULL::VARCHAR AS fournisseur_ds, imm, km_ds, nds_ds, @number_text(price) AS prix_unitaire_ds_ds,
       @number_text(quantity) AS qte_ds, NULL::VARCHAR AS entite_ds, NULL::VARCHAR AS technicien, code_art, imm_norm,
       NULL::VARCHAR AS ww_norm
FROM (SELECT *, qte_ds AS quantity, mt_ht_ds / nullif(qte_ds, 0) AS price FROM fleet_typed)
WHERE nds_ds IS NOT NULL AND imm_norm IS NOT NULL
