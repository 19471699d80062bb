-- Each payment's velocity, by pairing it with every earlier payment of its account.
-- uses: finite_transfers
SELECT a.row_id,
    coalesce(fsum(b.amount) FILTER (b.event_ts >= a.event_ts - INTERVAL 2 MINUTE), 0) AS amt_sum_2min,
    coalesce(fsum(b.amount) FILTER (b.event_ts >= a.event_ts - INTERVAL 5 MINUTE), 0) AS amt_sum_5min,
    coalesce(fsum(b.amount) FILTER (b.event_ts >= a.event_ts - INTERVAL 1 HOUR), 0) AS amt_sum_1h,
    coalesce(fsum(b.amount) FILTER (b.event_ts >= a.event_ts - INTERVAL 24 HOUR), 0) AS amt_sum_1d,
    count(*) FILTER (b.event_ts >= a.event_ts - INTERVAL 5 MINUTE) AS tx_count_5min,
    count(*) FILTER (b.event_ts >= a.event_ts - INTERVAL 1 HOUR) AS tx_count_1h,
    count(DISTINCT coalesce(b.device_id, ''))
        FILTER (b.event_ts >= a.event_ts - INTERVAL 5 MINUTE) AS distinct_device_5min,
    count(DISTINCT coalesce(b.ip_address, ''))
        FILTER (b.event_ts >= a.event_ts - INTERVAL 5 MINUTE) AS distinct_ip_5min,
    count(DISTINCT (round_even(b.latitude * 100, 0), round_even(b.longitude * 100, 0)))
        FILTER (b.event_ts >= a.event_ts - INTERVAL 5 MINUTE) AS distinct_location_5min
FROM finite_transfers a
LEFT JOIN finite_transfers b
    ON coalesce(a.source_account, '-1') = coalesce(b.source_account, '-1')
    AND b.event_ts BETWEEN a.event_ts - INTERVAL 24 HOUR AND a.event_ts
    AND (b.event_ts, b.row_id) < (a.event_ts, a.row_id)
GROUP BY a.row_id
