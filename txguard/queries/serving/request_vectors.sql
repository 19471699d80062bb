-- Every document's vector under every stored version, with velocity from the stored, a fresh and the live lookup.
-- uses: enrich_requests, enrich_from_fresh_snapshot, enrich_point_in_time, stored_slots
WITH enriched AS (
    SELECT 'stored' AS lookup, * FROM enrich_requests
    UNION ALL BY NAME
    SELECT *
    FROM (SELECT COLUMNS(lambda name: NOT regexp_matches(name, '_sum_|_count_|distinct_')) FROM unwrap_requests)
    JOIN (
        SELECT 'live' AS lookup, * EXCLUDE (source_account, as_of) FROM enrich_point_in_time
        UNION ALL
        SELECT 'fresh', * EXCLUDE (source_account) FROM enrich_from_fresh_snapshot
    ) USING (request_id, doc_no)
), engineered AS (
    SELECT lookup, request_id, doc_no, latitude, longitude, COLUMNS('_sum_|_count_|distinct_'),
        coalesce(d.amount, 0) AS amount,
        coalesce(d.fee, 0) AS fee,
        ln(1 + greatest(d.amount, 0)) AS log_amount,
        ln(1 + greatest(d.fee, 0)) AS log_fee,
        coalesce(d.fee / nullif(d.amount, 0), 0) AS fee_ratio,
        (latitude IS NOT NULL)::DOUBLE AS has_geo,
        (device_id IS NOT NULL)::DOUBLE AS has_device,
        (ip_address IS NOT NULL)::DOUBLE AS has_ip,
        (coalesce(source_bic, '') <> coalesce(destination_bic, ''))::DOUBLE AS cross_bank,
        coalesce(nullif(source_country_code, '') <> nullif(destination_country_code, ''), false)::DOUBLE AS cross_country
    FROM enriched d
), numbers AS (
    FROM engineered UNPIVOT INCLUDE NULLS (measure FOR feature IN (COLUMNS(* EXCLUDE (lookup, request_id, doc_no))))
), categories AS (
    SELECT lookup, request_id, doc_no, feature, coalesce(nullif(sent, ''), 'UNKNOWN') AS category
    FROM enriched UNPIVOT INCLUDE NULLS (sent FOR feature IN (
        channel, transaction_type, device_id, source_bic, destination_bic, source_account_type,
        destination_account_type, charge_bearer, charge_type
    ))
), entries AS (
    SELECT model_version, lookup, request_id, doc_no, slot, (coalesce(measure, median_value) - center_value) / scale_value AS x
    FROM numbers JOIN stored_slots USING (feature)
    UNION ALL
    SELECT model_version, lookup, request_id, doc_no, slot, 1 FROM categories JOIN stored_slots USING (feature, category)
), widths AS (
    SELECT model_version, max(slot) AS width FROM stored_slots GROUP BY model_version
), sparse AS (
    SELECT model_version, lookup, request_id, doc_no, list(slot) AS slots, list(x) AS xs FROM entries GROUP BY ALL
)
SELECT model_version, lookup, request_id, doc_no,
    [coalesce(xs[list_position(slots, slot)], 0) FOR slot IN generate_series(1, width)] AS features
FROM sparse JOIN widths USING (model_version)
