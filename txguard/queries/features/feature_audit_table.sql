-- Every payment with the values that enter preprocessing.
-- uses: row_features, velocity_features
SELECT
    r.*, v.* EXCLUDE (row_id), event_ts, transfer_id, transaction_id, transaction_direction, source_account,
    source_country_code, destination_account, destination_country_code, currency, country_code, ip_address
FROM transfers JOIN row_features r USING (row_id) JOIN velocity_features v USING (row_id)
