list_filter([coalesce(list_transform([@number($1)], lambda serial: @serial(serial))[1], @spelled($1))],
            lambda found: year(found) BETWEEN 2000 AND 2035)[1]
