sum(CASE WHEN abs($1) <= 1e20 THEN try_cast(($1)::VARCHAR AS DECIMAL(38, 6)) END)
