WITH files AS (
    SELECT file_id, modified_time, row_number() OVER (PARTITION BY folder_id ORDER BY age DESC) - 1 AS exports_since
    FROM accepted_files
    WHERE feed = 'ds'
)
SELECT nds_ds, file_id, modified_time AS last_seen, imm_norm, date_ds, exports_since
FROM ds_orders JOIN files USING (file_id)
ANTI JOIN (SELECT nds_ds FROM ds_accepted JOIN files USING (file_id) WHERE exports_since = 0) USING (nds_ds)
