-- Every active account's velocity at one moment.
-- uses: finite_transfers
SELECT source_account, TIMESTAMPTZ '2025-03-17 09:00:40Z' AS as_of,
    coalesce(fsum(amount) FILTER (event_ts >= whole_minute - INTERVAL 2 MINUTE), 0) AS amt_sum_2min,
    coalesce(fsum(amount) FILTER (event_ts >= whole_minute - INTERVAL 5 MINUTE), 0) AS amt_sum_5min,
    coalesce(fsum(amount) FILTER (event_ts >= whole_minute - INTERVAL 1 HOUR), 0) AS amt_sum_1h,
    coalesce(fsum(amount) FILTER (event_ts >= whole_minute - INTERVAL 24 HOUR), 0) AS amt_sum_1d,
    count(amount) FILTER (event_ts >= whole_minute - INTERVAL 5 MINUTE) AS tx_count_5min,
    count(amount) FILTER (event_ts >= whole_minute - INTERVAL 1 HOUR) AS tx_count_1h,
    count(DISTINCT device_id) FILTER (event_ts >= whole_minute - INTERVAL 5 MINUTE) AS distinct_device_5min,
    count(DISTINCT ip_address) FILTER (event_ts >= whole_minute - INTERVAL 5 MINUTE) AS distinct_ip_5min,
    count(DISTINCT if(latitude IS NULL OR longitude IS NULL, NULL, (latitude, longitude)))
        FILTER (event_ts >= whole_minute - INTERVAL 5 MINUTE) AS distinct_location_5min
FROM (SELECT *, TIMESTAMPTZ '2025-03-17 09:00:00Z' AS whole_minute FROM finite_transfers)
WHERE source_account IS NOT NULL AND event_ts >= whole_minute - INTERVAL 24 HOUR
GROUP BY source_account
