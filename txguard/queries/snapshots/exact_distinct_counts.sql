-- The exact counts that the sketches of the snapshot estimate.
-- uses: finite_transfers
WITH recent AS (
    SELECT *, event_ts >= TIMESTAMPTZ '2025-03-17 08:55:00Z' AS in_5min,
        if(latitude IS NULL OR longitude IS NULL, NULL, (latitude, longitude)) AS place
    FROM finite_transfers
    WHERE source_account IS NOT NULL AND event_ts >= TIMESTAMPTZ '2025-03-16 09:00:00Z'
)
SELECT source_account,
    count(DISTINCT device_id) FILTER (in_5min) AS distinct_device_5min,
    count(DISTINCT ip_address) FILTER (in_5min) AS distinct_ip_5min,
    count(DISTINCT place) FILTER (in_5min) AS distinct_location_5min,
    count(DISTINCT device_id) AS distinct_device_1d,
    count(DISTINCT ip_address) AS distinct_ip_1d,
    count(DISTINCT place) AS distinct_location_1d
FROM recent
GROUP BY source_account
