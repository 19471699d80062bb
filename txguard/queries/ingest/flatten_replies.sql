-- One typed row per element of a successful reply.
WITH elements AS (
    SELECT reply_id, replied_at, (generate_subscripts(elements, 1) - 1)::INTEGER AS element_no, unnest(elements) AS element
    FROM (SELECT *, CASE WHEN json_valid(body) THEN json_extract(body, '$.docs[*]') END AS elements
          FROM (SELECT DISTINCT * FROM backend_replies WHERE http_status = 200))
), results AS (
    SELECT *, CASE WHEN json_exists(element, '$.doc._source') THEN element -> '$.doc._source' ELSE element END AS document
    FROM elements
), texts AS (
    SELECT reply_id, element_no AS doc_no, replied_at,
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
        document ->> '$."distinct_location_5min"' AS distinct_location_5min,
        document ->> '$.ml.outlier_score' AS outlier_score,
        CASE WHEN json_type(document, '$.ml.is_anomaly') = 'BOOLEAN'
             THEN (document ->> '$.ml.is_anomaly') = 'true' END AS is_anomaly,
        document ->> '$.ml.band' AS band,
        document ->> '$.ml.model_id' AS model_id,
        document ->> '$.error.type' AS error_type
    FROM results
)
SELECT
    COLUMNS(lambda name: NOT regexp_full_match(name, 'amount|fee|latitude|longitude|amt_sum_.*|tx_count_.*|distinct_.*|outlier_score')),
    list_filter([TRY_CAST(regexp_extract(COLUMNS('^(amount|fee|latitude|longitude|amt_sum_.*|tx_count_.*|distinct_.*|outlier_score)$'),
                                         '^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *$') AS DOUBLE)],
                lambda number: isfinite(number))[1] AS "\1"
FROM texts
