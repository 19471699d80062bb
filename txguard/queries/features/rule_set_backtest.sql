-- What each candidate rule hits, alone and with its set.
-- uses: velocity_features
WITH measured AS (
    UNPIVOT (SELECT row_id, COLUMNS(* EXCLUDE (row_id))::DOUBLE FROM velocity_features)
    ON COLUMNS(* EXCLUDE (row_id)) INTO NAME feature VALUE measure
), candidates AS (
    SELECT *, coalesce(feature IN (SELECT feature FROM measured) AND comparison IN ('>=', '>')
                       AND isfinite(limit_value), false) AS is_valid
    FROM rule_limits
), hits AS (
    SELECT rule_id, rule_set, row_id, coalesce(source_account, '-1') AS account,
        count(*) OVER (PARTITION BY rule_set, row_id) AS n_rules
    FROM candidates JOIN measured USING (feature) JOIN transfers USING (row_id)
    WHERE is_valid AND if(comparison = '>', measure > limit_value, measure >= limit_value)
)
SELECT c.rule_id, c.rule_set, feature, is_valid,
    count(row_id) AS n_hits,
    count(DISTINCT account) AS n_accounts,
    count(*) FILTER (n_rules = 1) AS n_sole_hits,
    (SELECT count(DISTINCT row_id) FROM hits WHERE hits.rule_set = c.rule_set) AS n_set_hits
FROM candidates c LEFT JOIN hits h USING (rule_id)
GROUP BY c.rule_id, c.rule_set, feature, is_valid
