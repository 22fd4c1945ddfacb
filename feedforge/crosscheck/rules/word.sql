'(?i)(^|[^\pL\pN_])(' || $1 || ')($|[^\pL\pN_])'
