WITH written AS (
    SELECT 'ds' AS feed, doc_id, imm_norm, NULL AS vin_norm, ww_norm, run_time AS updated_at FROM ds_writes
    UNION ALL SELECT 'fleet', doc_id, imm_norm, NULL, ww_norm, run_time FROM fleet_writes
    UNION ALL SELECT 'cb', doc_id, imm_norm, NULL, NULL, run_time FROM cb_writes
    UNION ALL SELECT 'parc', doc_id, imm_norm, vin_norm, ww_norm, run_time FROM parc_writes
    UNION ALL SELECT 'rl', doc_id, imm_norm, NULL, NULL, run_time FROM rl_writes
    UNION ALL SELECT 'sin', doc_id, imm_norm, NULL, NULL, run_time FROM sin_writes
    UNION ALL SELECT 'cp', doc_id, imm_norm, vin_norm, ww_norm, updated_at FROM cp_after_second
), held AS (
    SELECT *, unnest(['imm', 'vin', 'ww']) AS kind, unnest([imm_norm, vin_norm, ww_norm]) AS value
    FROM (FROM written QUALIFY row_number() OVER (PARTITION BY feed, doc_id ORDER BY updated_at DESC) = 1)
), requests AS (
    SELECT request, @alphanumeric(text) AS letters
    FROM (SELECT request, @clean(request) AS text FROM (SELECT DISTINCT unnest([imm, vin, ww]) AS request FROM register_rows))
    WHERE request IS NOT NULL
), matches AS (
    SELECT request, feed, doc_id, min(kind) AS matched_on, imm_norm, updated_at
    FROM (SELECT request, unnest(['imm', 'vin', 'ww']) AS kind,
                 unnest([lower(letters), upper(letters), lower(letters)]) AS value FROM requests)
    JOIN held USING (kind, value)
    GROUP BY ALL
)
SELECT request, coalesce(feed, 'none') AS feed, doc_id, matched_on, imm_norm, updated_at
FROM requests LEFT JOIN matches USING (request)
