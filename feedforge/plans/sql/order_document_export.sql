WITH workshop AS (
    SELECT *, struct_pack(_id := doc_id, ds_no := doc_id, nds_ds := doc_id, vehicle_id := coalesce(imm_norm, ww_norm),
                          imm_norm, ww_norm, date_event := strftime(date_event, '%Y-%m-%dT%H:%M:%SZ')) AS fields
    FROM (
        SELECT 'ds' AS feed, doc_id, run_time, n_lines, lines, sig, imm_norm, ww_norm, date_event FROM ds_writes
        UNION ALL SELECT 'fleet', doc_id, run_time, n_lines, lines, sig, imm_norm, ww_norm, date_event FROM fleet_writes
    )
), purchase_fields AS (
    SELECT doc_id AS _id, h.* EXCLUDE (doc_id), imm_norm,
           coalesce(total_ht_cb, nullif(@number_text(amount_ht_sum_cb), '0')) AS total_ht_cb
    FROM cb_writes JOIN cb_headers h USING (doc_id, run_time)
), written AS (
    SELECT feed, doc_id, run_time, n_lines, lines, sig, 'lines_sig' AS signed_as, @json(fields)[:-2] AS head FROM workshop
    UNION ALL
    SELECT 'cb', doc_id, run_time, n_lines, lines, sig, 'doc_sig',
           @json(fields)[:-2] || ',"amount_ht_sum_cb":' || coalesce(@number_text(amount_ht_sum_cb), 'null')
    FROM cb_writes
    JOIN (SELECT _id AS doc_id, run_time, struct_pack(*COLUMNS(* EXCLUDE (run_time))) AS fields FROM purchase_fields)
        USING (doc_id, run_time)
), texts AS (
    SELECT *, format('{},"lines":{},"{}":"{}","created_at":"{}","updated_at":"{}"}}', head, lines, signed_as, sig,
                     strftime(min(run_time) OVER document, '%Y-%m-%dT%H:%M:%SZ'),
                     strftime(run_time, '%Y-%m-%dT%H:%M:%SZ')) AS text
    FROM written
    WINDOW document AS (PARTITION BY feed, doc_id)
    QUALIFY run_time = max(run_time) OVER document
)
SELECT feed, doc_id, n_lines, strlen(text) AS n_bytes, sha256(text) AS document_hash, sig AS lines_hash FROM texts
