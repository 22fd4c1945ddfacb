array_to_string(list_transform(regexp_extract_all(to_json($1)::VARCHAR, '\\u....|\\.|[^\\]+'),
                               lambda piece: IF(starts_with(piece, '\u'), lower(piece), piece)), '')
