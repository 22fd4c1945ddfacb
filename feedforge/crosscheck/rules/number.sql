CASE WHEN regexp_full_match($1, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(try_cast($1 AS DOUBLE))
     THEN try_cast($1 AS DOUBLE) END
