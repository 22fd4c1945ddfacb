WITH judged AS (
    SELECT *, text IS NOT NULL AND CASE
        WHEN kind = 'date' THEN @date(text) IS NULL
        WHEN kind = 'number' THEN @number(text) IS NULL
        ELSE column_name IN ('imm', 'vin', 'ww') AND @alphanumeric(text) IS NULL END AS invalid
    FROM spellings
)
SELECT feed, column_name, coalesce(sum(n), 0)::BIGINT AS n_rows,
       coalesce(sum(n) FILTER (raw_cell IS NULL), 0)::BIGINT AS n_null,
       coalesce(sum(n) FILTER (raw_cell IS NOT NULL AND text IS NULL), 0)::BIGINT AS n_blank,
       coalesce(sum(n) FILTER (raw_cell <> text), 0)::BIGINT AS n_altered,
       coalesce(sum(n) FILTER (invalid), 0)::BIGINT AS n_invalid,
       count(DISTINCT text) AS n_distinct, max(length(text))::INT AS max_length
FROM feed_columns LEFT JOIN judged USING (feed, column_name)
GROUP BY ALL
