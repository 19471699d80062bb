-- Each document with its account's stored velocity, or else its own.
-- uses: unwrap_requests, flat_snapshot
SELECT
    request_id, doc_no, transfer_id, transaction_id, transaction_direction, channel, transaction_type, source_bic,
    source_account, source_account_type, source_country_code, destination_bic, destination_account,
    destination_account_type, destination_country_code, currency, amount, fee, charge_type, charge_bearer,
    country_code, device_id, ip_address, latitude, longitude,
    refreshed_at IS NOT NULL AS matched,
    if(isfinite(s.amt_sum_2min), s.amt_sum_2min, d.amt_sum_2min) AS amt_sum_2min,
    if(isfinite(s.amt_sum_5min), s.amt_sum_5min, d.amt_sum_5min) AS amt_sum_5min,
    if(isfinite(s.amt_sum_1h), s.amt_sum_1h, d.amt_sum_1h) AS amt_sum_1h,
    if(isfinite(s.amt_sum_1d), s.amt_sum_1d, d.amt_sum_1d) AS amt_sum_1d,
    coalesce(s.tx_count_5min, d.tx_count_5min) AS tx_count_5min,
    coalesce(s.tx_count_1h, d.tx_count_1h) AS tx_count_1h,
    coalesce(s.distinct_device_5min, d.distinct_device_5min) AS distinct_device_5min,
    coalesce(s.distinct_ip_5min, d.distinct_ip_5min) AS distinct_ip_5min,
    coalesce(s.distinct_location_5min, d.distinct_location_5min) AS distinct_location_5min
FROM unwrap_requests d LEFT JOIN flat_snapshot s USING (source_account)
