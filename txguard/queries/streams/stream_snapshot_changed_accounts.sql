-- The stored snapshot, with every account that a cycle has refreshed as its last cycle left it.
-- uses: finite_transfers, flat_snapshot
WITH cycles AS (
    SELECT source_account, max(minute) AS refreshed_at, count(DISTINCT minute) AS n_refreshes
    FROM (SELECT *, date_trunc('minute', event_ts + INTERVAL 90 SECOND) AS minute FROM transfers)
    WHERE source_account IS NOT NULL AND indexed_at < minute AND minute <= TIMESTAMPTZ '2025-03-17 09:01:00Z'
    GROUP BY source_account
)
SELECT c.source_account, refreshed_at,
    coalesce(fsum(amount) FILTER (event_ts >= refreshed_at - INTERVAL 2 MINUTE), 0) AS amt_sum_2min,
    coalesce(fsum(amount) FILTER (event_ts >= refreshed_at - INTERVAL 5 MINUTE), 0) AS amt_sum_5min,
    coalesce(fsum(amount) FILTER (event_ts >= refreshed_at - INTERVAL 1 HOUR), 0) AS amt_sum_1h,
    coalesce(fsum(amount), 0) AS amt_sum_1d,
    count(amount) FILTER (event_ts >= refreshed_at - INTERVAL 5 MINUTE) AS tx_count_5min,
    count(amount) FILTER (event_ts >= refreshed_at - INTERVAL 1 HOUR) AS tx_count_1h,
    count(DISTINCT device_id) FILTER (event_ts >= refreshed_at - INTERVAL 5 MINUTE) AS distinct_device_5min,
    count(DISTINCT ip_address) FILTER (event_ts >= refreshed_at - INTERVAL 5 MINUTE) AS distinct_ip_5min,
    count(DISTINCT if(latitude IS NULL OR longitude IS NULL, NULL, (latitude, longitude)))
        FILTER (event_ts >= refreshed_at - INTERVAL 5 MINUTE) AS distinct_location_5min,
    n_refreshes
FROM cycles c
JOIN finite_transfers t
    ON t.source_account = c.source_account AND indexed_at < refreshed_at AND event_ts >= refreshed_at - INTERVAL 24 HOUR
GROUP BY c.source_account, refreshed_at, n_refreshes
UNION ALL
SELECT *, 0 FROM flat_snapshot ANTI JOIN cycles USING (source_account)
