SELECT feed, date_trunc('day', modified_time)::TIMESTAMP - to_days(back::INT) AS window_start, count(*) AS n_files,
       count(*) FILTER (size_bytes = 0) AS n_empty, sum(coalesce(size_bytes, 0))::BIGINT AS total_bytes,
       max(modified_time) AS last_modified
FROM (SELECT *, unnest(range(7)) AS back FROM accepted_files)
GROUP BY ALL
