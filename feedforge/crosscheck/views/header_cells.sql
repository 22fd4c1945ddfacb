SELECT feed, c.* FROM sheet_labels c JOIN accepted_files USING (file_id) WHERE row_no = header_row
