-- Which of the bank's rules each payment hits.
-- uses: velocity_features
SELECT row_id,
    amt_sum_2min >= 350000000 AS hit_amt_sum_2min,
    amt_sum_5min >= 100000000 AS hit_amt_sum_5min,
    amt_sum_1d >= 150000000 AS hit_amt_sum_1d,
    tx_count_5min >= 3 AS hit_tx_count_5min,
    tx_count_1h >= 51 AS hit_tx_count_1h,
    distinct_device_5min >= 2 AS hit_distinct_device_5min,
    distinct_ip_5min >= 2 AS hit_distinct_ip_5min,
    distinct_location_5min >= 2 AS hit_distinct_location_5min,
    (hit_amt_sum_2min OR hit_amt_sum_5min OR hit_amt_sum_1d OR hit_tx_count_5min OR hit_tx_count_1h
     OR hit_distinct_device_5min OR hit_distinct_ip_5min OR hit_distinct_location_5min)::INTEGER AS rule_hit
FROM velocity_features
