-- Training velocity against the lookup of each payment's own minute.
-- uses: velocity_features, lookups_at_payments
WITH compared AS (
    SELECT matched, unnest([
        {feature: 'amt_sum_2min', training: v.amt_sum_2min::DOUBLE, serving: s.amt_sum_2min::DOUBLE},
        {feature: 'amt_sum_5min', training: v.amt_sum_5min::DOUBLE, serving: s.amt_sum_5min::DOUBLE},
        {feature: 'amt_sum_1h', training: v.amt_sum_1h::DOUBLE, serving: s.amt_sum_1h::DOUBLE},
        {feature: 'amt_sum_1d', training: v.amt_sum_1d::DOUBLE, serving: s.amt_sum_1d::DOUBLE},
        {feature: 'tx_count_5min', training: v.tx_count_5min::DOUBLE, serving: s.tx_count_5min::DOUBLE},
        {feature: 'tx_count_1h', training: v.tx_count_1h::DOUBLE, serving: s.tx_count_1h::DOUBLE},
        {feature: 'distinct_device_5min', training: v.distinct_device_5min::DOUBLE, serving: s.distinct_device_5min::DOUBLE},
        {feature: 'distinct_ip_5min', training: v.distinct_ip_5min::DOUBLE, serving: s.distinct_ip_5min::DOUBLE},
        {feature: 'distinct_location_5min', training: v.distinct_location_5min::DOUBLE, serving: s.distinct_location_5min::DOUBLE}
    ], recursive := true)
    FROM transfers t
    JOIN velocity_features v USING (row_id)
    JOIN lookups_at_payments s ON s.source_account = t.source_account AND as_of = date_trunc('minute', event_ts)
)
SELECT feature,
    count(*) FILTER (matched) AS n_matched,
    count(*) FILTER (NOT matched) AS n_unmatched,
    count(*) FILTER (matched AND abs(training - serving) > 0.005) AS n_different,
    avg(training) FILTER (matched) AS mean_training,
    avg(serving) FILTER (matched) AS mean_serving,
    avg(abs(training - serving)) FILTER (matched) AS mean_abs_difference
FROM compared
GROUP BY feature
