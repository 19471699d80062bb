-- One typed row per exported document.
-- uses: page_hits
WITH texts AS (
    SELECT page_id, element_no AS hit_no,
        document ->> '$."@timestamp"' AS event_ts,
        document ->> '$."transferId"' AS transfer_id,
        document ->> '$."transactionId"' AS transaction_id,
        document ->> '$."transactionDirection"' AS transaction_direction,
        document ->> '$."channel"' AS channel,
        document ->> '$."transactionType"' AS transaction_type,
        document ->> '$."sourceBic"' AS source_bic,
        document ->> '$."sourceAccount"' AS source_account,
        document ->> '$."sourceAccountType"' AS source_account_type,
        document ->> '$."sourceCountryCode"' AS source_country_code,
        document ->> '$."destinationBic"' AS destination_bic,
        document ->> '$."destinationAccount"' AS destination_account,
        document ->> '$."destinationAccountType"' AS destination_account_type,
        document ->> '$."destinationCountryCode"' AS destination_country_code,
        document ->> '$."currency"' AS currency,
        document ->> '$."amount"' AS amount,
        document ->> '$."fee"' AS fee,
        document ->> '$."chargeType"' AS charge_type,
        document ->> '$."chargeBearer"' AS charge_bearer,
        document ->> '$."countryCode"' AS country_code,
        document ->> '$."deviceId"' AS device_id,
        document ->> '$."ipAddress"' AS ip_address,
        document ->> '$."latitude"' AS latitude,
        document ->> '$."longitude"' AS longitude
    FROM page_hits
    WHERE json_type(document) = 'OBJECT'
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
