SELECT f.* REPLACE (make_timestamp(epoch_us(modified_time)) AS modified_time), coalesce(m.feed, 'none') AS feed,
       header_row, dense_rank() OVER (ORDER BY f.modified_time, file_id) AS age,
       CASE WHEN m.feed IS NULL THEN 'name'
            WHEN trashed THEN 'trashed'
            WHEN file_name NOT ILIKE '%.xlsx' THEN 'extension'
            WHEN mime_type <> 'application/vnd.openxmlformats-officedocument.spreadsheetml.sheet' THEN 'mime'
            ELSE 'accepted' END AS verdict
FROM export_files f LEFT JOIN name_matches m USING (file_id)
