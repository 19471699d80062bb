-- The scored table beside the engineered features, as CSV keeps them: empty text reads back as null.
-- uses: rescore_history, feature_audit_table
WITH scored AS (
    SELECT row_id, event_ts, amount, fee, latitude, longitude, outlier_score, rule_hit,
        nullif(COLUMNS(* EXCLUDE (row_id, event_ts, amount, fee, latitude, longitude, outlier_score, rule_hit, is_anomaly)), '')
    FROM rescore_history
), engineered AS (
    SELECT row_id, COLUMNS('^log_|_ratio$|^has_|^cross_|_sum_|_count_|^distinct_') FROM feature_audit_table
)
FROM scored JOIN engineered USING (row_id)
