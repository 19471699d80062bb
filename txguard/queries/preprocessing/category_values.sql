-- One row per payment and categorical feature.
-- uses: row_features
SELECT row_id, feature, category,
    list_position([
        'channel', 'transaction_type', 'device_id', 'source_bic', 'destination_bic', 'source_account_type',
        'destination_account_type', 'charge_bearer', 'charge_type'
    ], feature) - 1 AS feature_no
FROM row_features
UNPIVOT (category FOR feature IN (
    channel, transaction_type, device_id, source_bic, destination_bic, source_account_type,
    destination_account_type, charge_bearer, charge_type
))
