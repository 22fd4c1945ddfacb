@exact_sum($1)::VARCHAR::DOUBLE
