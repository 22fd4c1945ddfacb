WITH best AS (
    SELECT file_id, row_no, feed, count(DISTINCT column_name) AS n_bound
    FROM sheet_labels JOIN feed_columns ON label = wanted JOIN feed_rules USING (feed)
    GROUP BY file_id, row_no, feed, feed_order
    QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY n_bound DESC, row_no, feed_order) = 1
)
SELECT file_id, IF(n_bound >= 3, feed, NULL) AS feed, IF(n_bound >= 3, row_no, NULL) AS header_row,
       coalesce(n_bound, 0)::INT AS n_bound
FROM (SELECT DISTINCT file_id FROM sheet_rows) LEFT JOIN best USING (file_id)
