-- Every payment's score, rule label and percentile band under every stored version.
-- uses: payment_scores, rule_hits
WITH thresholds AS (
    SELECT model_version, quantile_cont(outlier_score, 0.9) AS threshold_medium,
        quantile_cont(outlier_score, 0.95) AS threshold_p95, quantile_cont(outlier_score, 0.98) AS threshold_high
    FROM payment_scores
    GROUP BY model_version
)
SELECT *, CASE WHEN outlier_score >= threshold_high - 1e-13 THEN 'HIGH'
               WHEN outlier_score >= threshold_medium - 1e-13 THEN 'MEDIUM' ELSE 'LOW' END AS band
FROM payment_scores JOIN thresholds USING (model_version) JOIN rule_hits USING (row_id)
