-- The cut with the best F1, or the 95th percentile if no rule hits.
-- uses: precision_recall_curve
SELECT if(n_pos_label > 0, threshold, (SELECT quantile_cont(outlier_score, 0.95) FROM rescore_history))
        AS calibrated_threshold,
    if(n_pos_label > 0, 'f1_max_vs_rules', 'fallback_p95') AS calibration_method,
    f1, if(n_pos_label > 0, precision_value, NULL) AS precision_value, recall_value, n_pos_label
FROM (SELECT *, max(n_true) OVER () AS n_pos_label FROM precision_recall_curve)
ORDER BY n_true / (n_flagged + n_pos_label) DESC, threshold
LIMIT 1
