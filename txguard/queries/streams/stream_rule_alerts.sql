-- The payments that hit a rule on what was known when they arrived.
-- uses: velocity_on_arrival
SELECT row_id, transfer_id, coalesce(source_account, '-1') AS source_account, event_ts,
    list_sort(list_filter([
        if(amt_sum_2min >= 350000000, 'amt_sum_2min', NULL),
        if(amt_sum_5min >= 100000000, 'amt_sum_5min', NULL),
        if(amt_sum_1d >= 150000000, 'amt_sum_1d', NULL),
        if(tx_count_5min >= 3, 'tx_count_5min', NULL),
        if(tx_count_1h >= 51, 'tx_count_1h', NULL),
        if(distinct_device_5min >= 2, 'distinct_device_5min', NULL),
        if(distinct_ip_5min >= 2, 'distinct_ip_5min', NULL),
        if(distinct_location_5min >= 2, 'distinct_location_5min', NULL)
    ], lambda feature: feature IS NOT NULL)) AS rules_hit
FROM transfers JOIN velocity_on_arrival USING (row_id)
WHERE len(rules_hit) > 0
