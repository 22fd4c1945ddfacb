SELECT file_id, row_no, imm_norm, ref_sin, date_declaration, date_sin, n_rows FROM sin_latest
