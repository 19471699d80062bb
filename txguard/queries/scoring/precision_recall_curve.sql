-- Precision and recall against the rule labels at every distinct score.
-- uses: rescore_history
SELECT DISTINCT count(*) OVER at_or_above AS n_flagged, outlier_score AS threshold,
    (sum(rule_hit) OVER at_or_above)::BIGINT AS n_true,
    n_true / n_flagged AS precision_value,
    n_true / nullif(sum(rule_hit) OVER (), 0) AS recall_value,
    2 * precision_value * recall_value / (precision_value + recall_value + 1e-12) AS f1
FROM rescore_history
WINDOW at_or_above AS (ORDER BY outlier_score DESC)
