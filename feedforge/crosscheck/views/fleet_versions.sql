SELECT *, @json(line_list) AS lines, sha256(lines) AS sig
FROM (
    SELECT nds_ds AS doc_id, file_id, age, count(*)::INT AS n_lines,
           arg_min(imm_norm, row_no) AS imm_norm, max(ww_norm) AS ww_norm, max(date_ds)::TIMESTAMP AS date_event,
           list(struct_pack(date_ds, description_ds, designation_article_ds, fournisseur_ds, imm, km_ds, nds_ds,
                            prix_unitaire_ds_ds, qte_ds, entite_ds, technicien, code_art, imm_norm, ww_norm)
                ORDER BY coalesce(code_art, ''), coalesce(designation_article_ds, ''), coalesce(qte_ds, ''),
                         coalesce(prix_unitaire_ds_ds, ''), coalesce(description_ds, ''), row_no) AS line_list
    FROM fleet_conformed JOIN accepted_files USING (file_id)
    WHERE feed = 'fleet'
    GROUP BY nds_ds, file_id, age
)
