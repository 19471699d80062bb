-- Velocity of the receiving account.
-- uses: finite_transfers
SELECT a.row_id,
    coalesce(fsum(b.amount) FILTER (b.event_ts >= a.event_ts - INTERVAL 5 MINUTE), 0) AS in_sum_5min,
    coalesce(fsum(b.amount) FILTER (b.event_ts >= a.event_ts - INTERVAL 1 HOUR), 0) AS in_sum_1h,
    coalesce(fsum(b.amount) FILTER (b.event_ts >= a.event_ts - INTERVAL 24 HOUR), 0) AS in_sum_1d,
    count(*) FILTER (b.event_ts >= a.event_ts - INTERVAL 5 MINUTE) AS in_count_5min,
    count(*) FILTER (b.event_ts >= a.event_ts - INTERVAL 1 HOUR) AS in_count_1h,
    count(DISTINCT coalesce(b.source_account, ''))
        FILTER (b.event_ts >= a.event_ts - INTERVAL 1 HOUR) AS distinct_payer_1h,
    count(DISTINCT coalesce(b.source_bic, ''))
        FILTER (b.event_ts >= a.event_ts - INTERVAL 1 HOUR) AS distinct_bank_1h
FROM finite_transfers a
LEFT JOIN finite_transfers b
    ON coalesce(a.destination_account, '-1') = coalesce(b.destination_account, '-1')
    AND b.event_ts BETWEEN a.event_ts - INTERVAL 24 HOUR AND a.event_ts
    AND (b.event_ts, b.row_id) < (a.event_ts, a.row_id)
GROUP BY a.row_id
