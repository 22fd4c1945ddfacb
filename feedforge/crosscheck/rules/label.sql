-- DuckDB has no compatibility decomposition; this covers accents and full-width forms.
trim(regexp_replace(regexp_replace(regexp_replace(
    lower(strip_accents(coalesce(array_to_string(list_transform(regexp_extract_all($1, '(?s)[\x00-\x7f]+|.'), lambda piece:
        IF(unicode(piece) BETWEEN 65281 AND 65374, chr(unicode(piece) - 65248), piece)), ''), ''))),
    '[\pZ\x09-\x0d\x1c-\x1f\x85]', ' ', 'g'), '[^0-9a-z ]', '', 'g'), ' +', ' ', 'g'))
