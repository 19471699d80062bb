-- Every document's outcome under both stored versions and each lookup.
-- uses: request_paths
SELECT lookup, request_id, doc_no, favg(mean_value) AS outlier_score,
    outlier_score >= if(model_version = 'v2', 0.683755287095426, 0.6184259705500809) AS is_anomaly,
    CASE WHEN model_version = 'v2' THEN NULL WHEN outlier_score >= 0.7309104134367547 THEN 'HIGH'
         WHEN is_anomaly THEN 'MEDIUM' ELSE 'LOW' END AS band,
    model_version AS model_id
FROM request_paths
WHERE is_leaf
GROUP BY lookup, request_id, doc_no, model_version
