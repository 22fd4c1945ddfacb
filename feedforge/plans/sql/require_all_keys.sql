SELECT file_id, row_no, reference_rl, imm_norm FROM rl_accepted WHERE reference_rl IS NOT NULL AND imm_norm IS NOT NULL
