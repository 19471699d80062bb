-- The figures of the reply monitor, with the flagged accounts counted exactly instead of estimated.
-- uses: flatten_replies
SELECT (replied_at AT TIME ZONE 'UTC')::DATE AS reply_date, coalesce(model_id, 'UNKNOWN') AS model_id,
    count(*) AS n_docs,
    count(*) FILTER (band = 'MEDIUM') AS n_medium,
    count(*) FILTER (band = 'HIGH') AS n_high,
    count(error_type) AS n_errors,
    avg(outlier_score) AS mean_score,
    count(DISTINCT source_account) FILTER (band IN ('MEDIUM', 'HIGH')) AS flagged_accounts
FROM flatten_replies
GROUP BY ALL
