SELECT doc_id, line_no, @json(fields) AS line
FROM (
    SELECT doc_id, (generate_subscripts(line_list, 1) - 1)::INT AS line_no, unnest(line_list) AS fields
    FROM (FROM fleet_versions QUALIFY age = max(age) OVER (PARTITION BY doc_id))
)
