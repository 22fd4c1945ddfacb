CASE WHEN $1 >= 1 AND $1 < 2958466 THEN DATE '1899-12-30' + try_cast(trunc($1) AS INT) END
