-- Velocity over windows of up to a week.
-- uses: finite_transfers
SELECT a.row_id,
    coalesce(fsum(b.amount) FILTER (b.event_ts >= a.event_ts - INTERVAL 6 HOUR), 0) AS amt_sum_6h,
    coalesce(fsum(b.amount) FILTER (b.event_ts >= a.event_ts - INTERVAL 72 HOUR), 0) AS amt_sum_3d,
    coalesce(fsum(b.amount) FILTER (b.event_ts >= a.event_ts - INTERVAL 168 HOUR), 0) AS amt_sum_7d,
    count(*) FILTER (b.event_ts >= a.event_ts - INTERVAL 6 HOUR) AS tx_count_6h,
    count(*) FILTER (b.event_ts >= a.event_ts - INTERVAL 168 HOUR) AS tx_count_7d,
    count(DISTINCT coalesce(b.destination_account, ''))
        FILTER (b.event_ts >= a.event_ts - INTERVAL 24 HOUR) AS distinct_payee_1d,
    count(DISTINCT coalesce(b.ip_address, ''))
        FILTER (b.event_ts >= a.event_ts - INTERVAL 168 HOUR) AS distinct_ip_7d
FROM finite_transfers a
LEFT JOIN finite_transfers b
    ON coalesce(a.source_account, '-1') = coalesce(b.source_account, '-1')
    AND b.event_ts BETWEEN a.event_ts - INTERVAL 168 HOUR AND a.event_ts
    AND (b.event_ts, b.row_id) < (a.event_ts, a.row_id)
GROUP BY a.row_id
