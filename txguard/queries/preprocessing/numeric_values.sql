-- One row per payment and numeric feature.
-- uses: row_features, velocity_features
SELECT row_id, feature, if(isfinite(measure), measure, NULL) AS measure,
    list_position([
        'amount', 'fee', 'latitude', 'longitude', 'log_amount', 'log_fee', 'fee_ratio', 'has_geo', 'has_device',
        'has_ip', 'cross_bank', 'cross_country', 'amt_sum_2min', 'amt_sum_5min', 'amt_sum_1h', 'amt_sum_1d',
        'tx_count_5min', 'tx_count_1h', 'distinct_device_5min', 'distinct_ip_5min', 'distinct_location_5min'
    ], feature) - 1 AS feature_no
FROM (FROM row_features JOIN velocity_features USING (row_id))
UNPIVOT INCLUDE NULLS (measure FOR feature IN (
    amount, fee, latitude, longitude, log_amount, log_fee, fee_ratio, has_geo, has_device, has_ip, cross_bank,
    cross_country, amt_sum_2min, amt_sum_5min, amt_sum_1h, amt_sum_1d, tx_count_5min, tx_count_1h,
    distinct_device_5min, distinct_ip_5min, distinct_location_5min
))
