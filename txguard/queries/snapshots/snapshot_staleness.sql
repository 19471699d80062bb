-- The stored snapshot against a fresh one.
-- uses: flat_snapshot, velocity_snapshot
SELECT source_account,
    CASE WHEN refreshed_at IS NOT NULL AND as_of IS NOT NULL THEN
        if(abs(s.amt_sum_2min - f.amt_sum_2min) <= 0.005, 0, 1)
        + if(abs(s.amt_sum_5min - f.amt_sum_5min) <= 0.005, 0, 1)
        + if(abs(s.amt_sum_1h - f.amt_sum_1h) <= 0.005, 0, 1)
        + if(abs(s.amt_sum_1d - f.amt_sum_1d) <= 0.005, 0, 1)
        + if(abs(s.tx_count_5min - f.tx_count_5min) <= 0.005, 0, 1)
        + if(abs(s.tx_count_1h - f.tx_count_1h) <= 0.005, 0, 1)
        + if(abs(s.distinct_device_5min - f.distinct_device_5min) <= 0.005, 0, 1)
        + if(abs(s.distinct_ip_5min - f.distinct_ip_5min) <= 0.005, 0, 1)
        + if(abs(s.distinct_location_5min - f.distinct_location_5min) <= 0.005, 0, 1)
    END AS n_different,
    CASE WHEN refreshed_at IS NULL THEN 'missing' WHEN as_of IS NULL THEN 'expired'
         WHEN n_different = 0 THEN 'current' ELSE 'stale' END AS finding,
    floor((epoch_us(TIMESTAMPTZ '2025-03-17 09:00:40Z') - epoch_us(refreshed_at)) / 1e6)::BIGINT AS age_seconds,
    if(isfinite(s.amt_sum_1d), s.amt_sum_1d, NULL) AS stored_sum_1d,
    if(isfinite(f.amt_sum_1d), f.amt_sum_1d, NULL) AS fresh_sum_1d
FROM flat_snapshot s FULL JOIN velocity_snapshot f USING (source_account)
