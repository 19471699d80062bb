-- Each document with the velocity of the minute it was received in, or else its own.
-- uses: unwrap_requests, lookups_at_requests
SELECT request_id, doc_no, d.source_account, as_of, matched,
    if(matched, s.amt_sum_2min, d.amt_sum_2min) AS amt_sum_2min,
    if(matched, s.amt_sum_5min, d.amt_sum_5min) AS amt_sum_5min,
    if(matched, s.amt_sum_1h, d.amt_sum_1h) AS amt_sum_1h,
    if(matched, s.amt_sum_1d, d.amt_sum_1d) AS amt_sum_1d,
    if(matched, s.tx_count_5min, d.tx_count_5min) AS tx_count_5min,
    if(matched, s.tx_count_1h, d.tx_count_1h) AS tx_count_1h,
    if(matched, s.distinct_device_5min, d.distinct_device_5min) AS distinct_device_5min,
    if(matched, s.distinct_ip_5min, d.distinct_ip_5min) AS distinct_ip_5min,
    if(matched, s.distinct_location_5min, d.distinct_location_5min) AS distinct_location_5min
FROM unwrap_requests d
JOIN lookups_at_requests s
    ON s.source_account IS NOT DISTINCT FROM d.source_account AND as_of = date_trunc('minute', received_at)
