SELECT file_id, row_no, imm_norm, client, date_fin_cp, n_rows FROM cp_latest
