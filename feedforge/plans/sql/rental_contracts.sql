FROM cp_after_second
