SELECT *, @clean(raw_cell) AS text
FROM (
    SELECT feed, column_name, kind, raw_cell, count(*) AS n
    FROM raw_cells JOIN feed_columns USING (feed, column_name)
    GROUP BY ALL
)
