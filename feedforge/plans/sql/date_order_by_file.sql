WITH numbered AS (
    SELECT feed, column_name, raw_cell,
           try_cast(regexp_extract(text, '^(\d\d?)[-./](\d\d?)[-./]', 1) AS INT) AS one,
           try_cast(regexp_extract(text, '^(\d\d?)[-./](\d\d?)[-./]', 2) AS INT) AS two
    FROM spellings
    WHERE kind = 'date' AND @date(text) IS NOT NULL
)
SELECT feed, file_id, column_name, count(*) AS n_rows, count(*) FILTER (one > 12) AS n_day_first,
       count(*) FILTER (two > 12) AS n_month_first,
       count(*) FILTER (greatest(one, two) <= 12 AND one <> two) AS n_ambiguous,
       ln(1 / 99) + (n_month_first - n_day_first) * ln(19) AS log_odds, log_odds > 0 AS is_month_first
FROM (FROM raw_cells SEMI JOIN (FROM feed_columns WHERE kind = 'date') USING (feed, column_name))
LEFT JOIN numbered USING (feed, column_name, raw_cell)
SEMI JOIN accepted_files USING (feed, file_id)
GROUP BY feed, file_id, column_name
