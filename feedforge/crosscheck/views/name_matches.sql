SELECT file_id, feed, header_row
FROM export_files JOIN feed_rules ON CASE feed
    WHEN 'ds' THEN regexp_matches(file_name, @word('DS|Devis[ _-]?Service|Bon[ _-]?de[ _-]?R[eé]paration'))
    WHEN 'fleet' THEN file_name ILIKE '%YFACFLEETDS%'
    WHEN 'cb' THEN regexp_matches(file_name, @word('YBONC|Bon[ _-]?de[ _-]?Commande|BC'))
    WHEN 'cp' THEN regexp_matches(file_name, @word('CP'))
    WHEN 'parc' THEN regexp_matches(file_name, @word('PARC'))
    WHEN 'rl' THEN regexp_matches(file_name, @word('RL|REMPLACEMENT'))
    WHEN 'sin' THEN regexp_matches(file_name, @word('SIN'))
END
