WITH pairs AS (
    SELECT file_id, lag(file_id) OVER (PARTITION BY folder_id ORDER BY age) AS previous_file_id
    FROM (SELECT DISTINCT file_id, folder_id, age FROM fleet_accepted)
    QUALIFY previous_file_id IS NOT NULL
), contents AS (
    SELECT file_id, nds_ds, list_sort(list(to_json(struct_pack(
        date_ds, code_art, designation_article_ds, quantity := @number_text(qte_ds), amount := @number_text(mt_ht_ds),
        imm, km_ds, description_ds))::VARCHAR)) AS content
    FROM fleet_accepted
    WHERE nds_ds IS NOT NULL
    GROUP BY file_id, nds_ds
), compared AS (
    FROM (SELECT file_id, nds_ds, content AS later FROM contents)
    FULL JOIN (SELECT p.file_id, nds_ds, content AS earlier FROM contents c JOIN pairs p ON c.file_id = previous_file_id)
    USING (file_id, nds_ds)
)
SELECT file_id, previous_file_id, count(later) FILTER (earlier IS NULL) AS n_added,
       count(earlier) FILTER (later IS NULL) AS n_removed, count(*) FILTER (later <> earlier) AS n_changed,
       count(*) FILTER (later = earlier) AS n_unchanged
FROM pairs LEFT JOIN compared USING (file_id)
GROUP BY ALL
