-- The surrogate's band against the forest's, both under the forest's thresholds.
-- uses: banded_payments
SELECT *, n_rows / sum(n_rows) OVER (PARTITION BY forest_band) AS share_of_forest_band
FROM (
    SELECT band AS forest_band,
        CASE WHEN prediction >= threshold_high THEN 'HIGH'
             WHEN prediction >= threshold_medium THEN 'MEDIUM' ELSE 'LOW' END AS surrogate_band,
        count(*) AS n_rows, sum(rule_hit)::BIGINT AS n_rule_hits
    FROM banded_payments
    WHERE model_version = 'v3'
    GROUP BY ALL
)
