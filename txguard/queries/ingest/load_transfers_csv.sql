-- One typed row per sound CSV line.
-- uses: csv_records
WITH texts AS (
    SELECT line_id, file_name,
        fields[list_position(header, '@timestamp')] AS event_ts,
        fields[list_position(header, 'transferId')] AS transfer_id,
        fields[list_position(header, 'transactionId')] AS transaction_id,
        fields[list_position(header, 'transactionDirection')] AS transaction_direction,
        fields[list_position(header, 'channel')] AS channel,
        fields[list_position(header, 'transactionType')] AS transaction_type,
        fields[list_position(header, 'sourceBic')] AS source_bic,
        fields[list_position(header, 'sourceAccount')] AS source_account,
        fields[list_position(header, 'sourceAccountType')] AS source_account_type,
        fields[list_position(header, 'sourceCountryCode')] AS source_country_code,
        fields[list_position(header, 'destinationBic')] AS destination_bic,
        fields[list_position(header, 'destinationAccount')] AS destination_account,
        fields[list_position(header, 'destinationAccountType')] AS destination_account_type,
        fields[list_position(header, 'destinationCountryCode')] AS destination_country_code,
        fields[list_position(header, 'currency')] AS currency,
        fields[list_position(header, 'amount')] AS amount,
        fields[list_position(header, 'fee')] AS fee,
        fields[list_position(header, 'chargeType')] AS charge_type,
        fields[list_position(header, 'chargeBearer')] AS charge_bearer,
        fields[list_position(header, 'countryCode')] AS country_code,
        fields[list_position(header, 'deviceId')] AS device_id,
        fields[list_position(header, 'ipAddress')] AS ip_address,
        fields[list_position(header, 'latitude')] AS latitude,
        fields[list_position(header, 'longitude')] AS longitude
    FROM csv_records
    WHERE is_sound
)
SELECT
    COLUMNS(lambda name: NOT regexp_full_match(name, 'amount|fee|latitude|longitude|event_ts')),
    CASE WHEN regexp_full_match(event_ts, '\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)')
         THEN TRY_CAST(event_ts AS TIMESTAMPTZ)
         WHEN regexp_full_match(event_ts, '\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?')
         THEN TRY_CAST(event_ts || 'Z' AS TIMESTAMPTZ) END AS event_ts,
    list_filter([TRY_CAST(regexp_extract(COLUMNS('^(amount|fee|latitude|longitude)$'),
                                         '^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *$') AS DOUBLE)],
                lambda number: isfinite(number))[1] AS "\1"
FROM texts
