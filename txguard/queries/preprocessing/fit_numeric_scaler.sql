-- Each numeric feature's median, and the center and scale of its values after filling.
-- uses: numeric_values
WITH medians AS (
    SELECT feature, quantile_cont(measure, 0.5) AS median_value FROM numeric_values GROUP BY feature
), filled AS (
    SELECT *, coalesce(measure, median_value) AS x FROM numeric_values JOIN medians USING (feature)
    WHERE median_value IS NOT NULL
)
SELECT feature, feature_no, count(*) - count(measure) AS n_missing, median_value,
    quantile_cont(x, 0.5) AS center_value,
    coalesce(nullif(quantile_cont(x, 0.75) - quantile_cont(x, 0.25), 0), 1) AS scale_value
FROM filled
GROUP BY feature, feature_no, median_value
