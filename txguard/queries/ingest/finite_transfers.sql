-- The payment index with NaN and infinite numbers turned into null.
SELECT * REPLACE (
    if(isfinite(amount), amount, NULL) AS amount,
    if(isfinite(fee), fee, NULL) AS fee,
    if(isfinite(latitude), latitude, NULL) AS latitude,
    if(isfinite(longitude), longitude, NULL) AS longitude
)
FROM transfers
