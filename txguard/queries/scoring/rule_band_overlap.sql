-- The bands of the payments under each rule, under any and under none.
-- uses: banded_payments
WITH membership AS (
    UNPIVOT (
        SELECT band, outlier_score, COLUMNS('^hit_(.*)') AS "\1", rule_hit = 1 AS any_rule, rule_hit = 0 AS no_rule
        FROM banded_payments WHERE model_version = 'v3'
    ) ON COLUMNS(* EXCLUDE (band, outlier_score)) INTO NAME rule_name VALUE covered
)
SELECT rule_name,
    count(*) FILTER (covered AND band = 'LOW') AS n_low,
    count(*) FILTER (covered AND band = 'MEDIUM') AS n_medium,
    count(*) FILTER (covered AND band = 'HIGH') AS n_high,
    (n_medium + n_high) / nullif(n_low + n_medium + n_high, 0) AS flagged_share,
    avg(outlier_score) FILTER (covered) AS mean_score
FROM membership
GROUP BY rule_name
