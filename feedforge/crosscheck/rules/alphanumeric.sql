nullif(regexp_replace($1, '[^0-9A-Za-z]', '', 'g'), '')
