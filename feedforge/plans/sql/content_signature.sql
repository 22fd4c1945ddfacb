SELECT doc_id, file_id, sig AS doc_sig FROM parc_versions
