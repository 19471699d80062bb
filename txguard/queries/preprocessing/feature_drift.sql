-- Daily median and spread of each numeric feature, in units of the stored scale.
-- uses: numeric_values
SELECT (indexed_at AT TIME ZONE 'UTC')::DATE AS arrival_date, feature, count(measure) AS n_values,
    quantile_cont(measure, 0.5) AS day_median,
    (day_median - center_value) / scale_value AS median_shift,
    (quantile_cont(measure, 0.75) - quantile_cont(measure, 0.25)) / scale_value AS spread_ratio
FROM numeric_values JOIN transfers USING (row_id) JOIN scaler_params USING (feature)
WHERE model_version = 'v3'
GROUP BY arrival_date, feature, center_value, scale_value
