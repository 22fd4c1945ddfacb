CASE WHEN $1 = 0 THEN '0'
     WHEN NOT isfinite($1) THEN NULL
     WHEN NOT contains(($1)::VARCHAR, 'e') THEN regexp_replace(($1)::VARCHAR, '\.0$', '')
     ELSE list_transform([string_split(replace(abs($1)::VARCHAR, '.', ''), 'e')], lambda parts:
         IF($1 < 0, '-', '') || IF(parts[2]::INT < 0, '0.' || repeat('0', -parts[2]::INT - 1) || parts[1],
                                   rpad(parts[1], parts[2]::INT + 1, '0')))[1] END
