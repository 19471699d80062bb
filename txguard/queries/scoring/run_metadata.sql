-- The record of scoring the history with the stored version v3.
-- uses: banded_payments, calibrate_threshold
SELECT model_version AS model_id, count(*) AS n_train, min(raw_score) AS raw_min, max(raw_score) AS raw_max,
    threshold_medium, threshold_p95, threshold_high,
    count(*) FILTER (band <> 'LOW') AS n_outliers_med, count(*) FILTER (band = 'HIGH') AS n_outliers_high,
    n_pos_label, calibrated_threshold, calibration_method, f1
FROM banded_payments JOIN (SELECT 'v3' AS model_version, * FROM calibrate_threshold) USING (model_version)
GROUP BY ALL
