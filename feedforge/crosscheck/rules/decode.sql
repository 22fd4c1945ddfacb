CASE WHEN NOT contains($1, '_x') THEN $1 ELSE array_to_string(list_transform(
    regexp_extract_all($1, '_x[dD][89abAB][[:xdigit:]]{2}__x[dD][c-fC-F][[:xdigit:]]{2}_|_x[[:xdigit:]]{4}_|[^_]+|_'),
    lambda piece: CASE
        WHEN NOT starts_with(piece, '_x') THEN piece
        WHEN length(piece) = 14
            THEN chr(65536 + (('0x' || piece[3:6])::INT - 55296) * 1024 + ('0x' || piece[10:13])::INT - 56320)
        WHEN ('0x' || piece[3:6])::INT < 32 THEN ' '
        WHEN ('0x' || piece[3:6])::INT BETWEEN 55296 AND 57343 THEN chr(65533)
        ELSE chr(('0x' || piece[3:6])::INT) END), '') END
