list_transform([lower(regexp_replace($1, '(?s)[ T][0-9]+:.*', ''))], lambda bare: list_filter([
    coalesce(list_transform([@number($1)], lambda serial: @serial(serial))[1], @spelled($1)),
    IF(regexp_full_match(bare, '\d{8}'), try_strptime(bare, '%Y%m%d'), NULL)::DATE,
    IF(regexp_full_match(bare, '\d\d? \S+ \d{4}'), try_cast(split_part(bare, ' ', 3) || '-' || list_position(
        ['janvier', 'février', 'mars', 'avril', 'mai', 'juin', 'juillet', 'août', 'septembre', 'octobre', 'novembre',
         'décembre'], split_part(bare, ' ', 2)) || '-' || split_part(bare, ' ', 1) AS DATE), NULL)
], lambda found: year(found) BETWEEN 1990 AND 2035)[1])[1]
