-- How payments move between the bands of v2 and v3.
-- uses: banded_payments
SELECT v2.band AS band_v2, v3.band AS band_v3, count(*) AS n_rows, sum(v3.rule_hit)::BIGINT AS n_rule_hits,
    avg(v2.outlier_score) AS mean_score_v2, avg(v3.outlier_score) AS mean_score_v3
FROM banded_payments v2 JOIN banded_payments v3 USING (row_id)
WHERE v2.model_version = 'v2' AND v3.model_version = 'v3'
GROUP BY ALL
