-- The stored snapshot with its values taken out of their structs.
SELECT source_account, refreshed_at,
    amt_sum_2min.s AS amt_sum_2min,
    amt_sum_5min.s AS amt_sum_5min,
    amt_sum_1h.s AS amt_sum_1h,
    amt_sum_1d.s AS amt_sum_1d,
    tx_count_5min.c AS tx_count_5min,
    tx_count_1h.c AS tx_count_1h,
    distinct_device_5min.d AS distinct_device_5min,
    distinct_ip_5min.d AS distinct_ip_5min,
    distinct_location_5min.d AS distinct_location_5min
FROM stored_snapshot
