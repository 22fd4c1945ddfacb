SELECT file_id, row_no, t.description_ds, t.designation_article_ds, t.fournisseur_ds, t.imm, t.nds_ds, t.entite_ds,
       t.technicien, t.code_art, t.ww, imm_norm, ww_norm,
       (t.description_ds IS DISTINCT FROM r.description_ds)::INT
       + (t.designation_article_ds IS DISTINCT FROM r.designation_article_ds)::INT
       + (t.fournisseur_ds IS DISTINCT FROM r.fournisseur_ds)::INT + (t.imm IS DISTINCT FROM r.imm)::INT
       + (t.nds_ds IS DISTINCT FROM r.nds_ds)::INT + (t.entite_ds IS DISTINCT FROM r.entite_ds)::INT
       + (t.technicien IS DISTINCT FROM r.technicien)::INT + (t.code_art IS DISTINCT FROM r.code_art)::INT
       + (t.ww IS DISTINCT FROM r.ww)::INT AS n_changed
FROM ds_typed t JOIN service_lines r USING (file_id, row_no)
