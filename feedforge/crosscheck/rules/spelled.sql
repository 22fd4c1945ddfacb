list_transform([translate(regexp_replace($1, '(?s)[ T][0-9]+:.*', ''), '-.', '//')], lambda day: CASE
    WHEN regexp_full_match(day, '\d{4}/\d\d?/\d\d?') THEN try_strptime(day, '%Y/%m/%d')
    WHEN regexp_full_match(day, '\d\d?/\d\d?/\d{4}') THEN try_strptime(day, ['%d/%m/%Y', '%m/%d/%Y'])
    WHEN regexp_full_match(day, '\d\d?/\d\d?/\d\d')
        THEN try_strptime(day[:-3] || '20' || day[-2:], ['%d/%m/%Y', '%m/%d/%Y'])
    WHEN regexp_full_match(day, '\d\d? [A-Za-z]+ \d{4}') THEN try_strptime(day, ['%d %b %Y', '%d %B %Y'])
    END)[1]::DATE
