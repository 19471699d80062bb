-- The lookup of each account in every minute in which a request named it.
-- uses: finite_transfers, unwrap_requests
WITH wanted AS (
    SELECT DISTINCT source_account, date_trunc('minute', received_at) AS as_of FROM unwrap_requests
)
SELECT w.source_account, as_of, count(row_id) > 0 AS matched,
    coalesce(fsum(amount) FILTER (event_ts >= as_of - INTERVAL 2 MINUTE), 0) AS amt_sum_2min,
    coalesce(fsum(amount) FILTER (event_ts >= as_of - INTERVAL 5 MINUTE), 0) AS amt_sum_5min,
    coalesce(fsum(amount) FILTER (event_ts >= as_of - INTERVAL 1 HOUR), 0) AS amt_sum_1h,
    coalesce(fsum(amount) FILTER (event_ts >= as_of - INTERVAL 24 HOUR), 0) AS amt_sum_1d,
    count(amount) FILTER (event_ts >= as_of - INTERVAL 5 MINUTE) AS tx_count_5min,
    count(amount) FILTER (event_ts >= as_of - INTERVAL 1 HOUR) AS tx_count_1h,
    count(DISTINCT device_id) FILTER (event_ts >= as_of - INTERVAL 5 MINUTE) AS distinct_device_5min,
    count(DISTINCT ip_address) FILTER (event_ts >= as_of - INTERVAL 5 MINUTE) AS distinct_ip_5min,
    count(DISTINCT if(latitude IS NULL OR longitude IS NULL, NULL, (latitude, longitude)))
        FILTER (event_ts >= as_of - INTERVAL 5 MINUTE) AS distinct_location_5min
FROM wanted w
LEFT JOIN finite_transfers t
    ON t.source_account = w.source_account AND indexed_at < as_of AND event_ts >= as_of - INTERVAL 24 HOUR
GROUP BY w.source_account, as_of
