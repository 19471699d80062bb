-- Each document with its account's velocity from a fresh snapshot, or else its own.
-- uses: unwrap_requests, velocity_snapshot
SELECT request_id, doc_no, source_account, as_of IS NOT NULL AS matched,
    coalesce(s.amt_sum_2min, d.amt_sum_2min) AS amt_sum_2min,
    coalesce(s.amt_sum_5min, d.amt_sum_5min) AS amt_sum_5min,
    coalesce(s.amt_sum_1h, d.amt_sum_1h) AS amt_sum_1h,
    coalesce(s.amt_sum_1d, d.amt_sum_1d) AS amt_sum_1d,
    coalesce(s.tx_count_5min, d.tx_count_5min) AS tx_count_5min,
    coalesce(s.tx_count_1h, d.tx_count_1h) AS tx_count_1h,
    coalesce(s.distinct_device_5min, d.distinct_device_5min) AS distinct_device_5min,
    coalesce(s.distinct_ip_5min, d.distinct_ip_5min) AS distinct_ip_5min,
    coalesce(s.distinct_location_5min, d.distinct_location_5min) AS distinct_location_5min
FROM unwrap_requests d LEFT JOIN velocity_snapshot s USING (source_account)
