$1
