-- Each payment's own features.
-- uses: finite_transfers
SELECT row_id, amount, fee, latitude, longitude,
    ln(1 + greatest(amount, 0)) AS log_amount,
    ln(1 + greatest(fee, 0)) AS log_fee,
    coalesce(fee / nullif(amount, 0), 0) AS fee_ratio,
    (latitude IS NOT NULL)::INTEGER AS has_geo,
    (t.device_id IS NOT NULL)::INTEGER AS has_device,
    (ip_address IS NOT NULL)::INTEGER AS has_ip,
    (coalesce(t.source_bic, '') <> coalesce(t.destination_bic, ''))::INTEGER AS cross_bank,
    coalesce(nullif(source_country_code, '') <> nullif(destination_country_code, ''), false)::INTEGER AS cross_country,
    coalesce(nullif(channel, ''), 'UNKNOWN') AS channel,
    coalesce(nullif(transaction_type, ''), 'UNKNOWN') AS transaction_type,
    coalesce(nullif(device_id, ''), 'UNKNOWN') AS device_id,
    coalesce(nullif(source_bic, ''), 'UNKNOWN') AS source_bic,
    coalesce(nullif(destination_bic, ''), 'UNKNOWN') AS destination_bic,
    coalesce(nullif(source_account_type, ''), 'UNKNOWN') AS source_account_type,
    coalesce(nullif(destination_account_type, ''), 'UNKNOWN') AS destination_account_type,
    coalesce(nullif(charge_bearer, ''), 'UNKNOWN') AS charge_bearer,
    coalesce(nullif(charge_type, ''), 'UNKNOWN') AS charge_type
FROM finite_transfers t
