-- The three largest positive contributions to each flagged document's score.
-- uses: score_request_batch
WITH credits AS (
    SELECT request_id, doc_no, feature_name, outlier_score,
        round(fsum(child.mean_value - parent.mean_value)
              / (SELECT count(*) FROM model_trees WHERE model_version = 'v3' AND model_kind = 'surrogate'), 9) AS contribution
    FROM score_request_batch
    JOIN request_paths child USING (request_id, doc_no)
    JOIN stored_nodes parent ON parent.tree_id = child.tree_id AND parent.node_no = child.parent_no
    WHERE is_anomaly AND lookup = 'stored' AND child.model_version = 'v3'
    GROUP BY request_id, doc_no, feature_name, outlier_score
)
SELECT *, (row_number() OVER (PARTITION BY request_id, doc_no ORDER BY contribution DESC, feature_name))::INTEGER AS rank_no
FROM credits
WHERE contribution > 0
QUALIFY rank_no <= 3
