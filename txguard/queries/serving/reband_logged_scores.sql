-- Logged decisions against the bands that each model's own scores would give.
-- uses: flatten_replies
WITH logged AS (
    SELECT model_id, coalesce(band, 'UNKNOWN') AS logged_band, coalesce(outlier_score, 0) AS score FROM flatten_replies
), thresholds AS (
    SELECT model_id, quantile_cont(score, 0.9) AS threshold_medium, quantile_cont(score, 0.98) AS threshold_high
    FROM logged
    GROUP BY model_id
)
SELECT model_id, logged_band,
    CASE WHEN score >= threshold_high - 1e-13 THEN 'HIGH'
         WHEN score >= threshold_medium - 1e-13 THEN 'MEDIUM' ELSE 'LOW' END AS new_band,
    count(*) AS n_docs, threshold_medium, threshold_high
FROM logged JOIN thresholds USING (model_id)
GROUP BY ALL
