-- One typed row per usable document of a request.
-- uses: request_elements
WITH texts AS (
    SELECT request_id, element_no AS doc_no, received_at, wrapped,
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
        document ->> '$."longitude"' AS longitude,
        document ->> '$."amt_sum_2min"' AS amt_sum_2min,
        document ->> '$."amt_sum_5min"' AS amt_sum_5min,
        document ->> '$."amt_sum_1h"' AS amt_sum_1h,
        document ->> '$."amt_sum_1d"' AS amt_sum_1d,
        document ->> '$."tx_count_5min"' AS tx_count_5min,
        document ->> '$."tx_count_1h"' AS tx_count_1h,
        document ->> '$."distinct_device_5min"' AS distinct_device_5min,
        document ->> '$."distinct_ip_5min"' AS distinct_ip_5min,
        document ->> '$."distinct_location_5min"' AS distinct_location_5min
    FROM request_elements
    WHERE json_type(document) = 'OBJECT'
)
SELECT
    COLUMNS(lambda name: NOT regexp_full_match(name, 'amount|fee|latitude|longitude|amt_sum_.*|tx_count_.*|distinct_.*')),
    list_filter([TRY_CAST(regexp_extract(COLUMNS('^(amount|fee|latitude|longitude|amt_sum_.*|tx_count_.*|distinct_.*)$'),
                                         '^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *$') AS DOUBLE)],
                lambda number: isfinite(number))[1] AS "\1"
FROM texts
