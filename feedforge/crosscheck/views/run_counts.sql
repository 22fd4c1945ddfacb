WITH brought AS (
    SELECT 'ds' AS feed, run_time, doc_id, sig FROM ds_incoming
    UNION ALL SELECT 'fleet', run_time, doc_id, sig FROM fleet_incoming
    UNION ALL SELECT 'cb', run_time, doc_id, sig FROM cb_incoming
    UNION ALL SELECT 'parc', run_time, doc_id, sig FROM parc_incoming
    UNION ALL SELECT 'rl', run_time, doc_id, sig FROM rl_incoming
    UNION ALL SELECT 'sin', run_time, doc_id, sig FROM sin_incoming
), compared AS (
    SELECT feed, run_time, sig, lag(sig) OVER (PARTITION BY feed, doc_id ORDER BY run_time) AS stored_sig FROM brought
    UNION ALL
    SELECT 'cp', run_time, sig, IF(month(run_time) = 4, a.doc_sig, b.doc_sig)
    FROM cp_incoming LEFT JOIN cp_purged_first a USING (doc_id) LEFT JOIN cp_purged_second b USING (doc_id)
), counted AS (
    SELECT feed, run_time, count(sig) - count(stored_sig) AS inserted,
           count(*) FILTER (sig <> stored_sig) AS updated, count(*) FILTER (sig = stored_sig) AS skipped
    FROM (SELECT feed, run_time FROM feed_rules, run_times) LEFT JOIN compared USING (feed, run_time)
    GROUP BY ALL
), contract_sizes(feed, run_time, purged, stored) AS (
    SELECT 'cp', TIMESTAMP '2025-04-01', (SELECT count(*) FROM stored_contracts) - (SELECT count(*) FROM cp_purged_first),
           (SELECT count(*) FROM cp_after_first)
    UNION ALL
    SELECT 'cp', TIMESTAMP '2025-07-01', (SELECT count(*) FROM cp_after_first) - (SELECT count(*) FROM cp_purged_second),
           (SELECT count(*) FROM cp_after_second)
)
SELECT counted.*, coalesce(purged, 0) AS purged,
       coalesce(stored, sum(inserted) OVER (PARTITION BY feed ORDER BY run_time))::BIGINT AS stored
FROM counted LEFT JOIN contract_sizes USING (feed, run_time)
