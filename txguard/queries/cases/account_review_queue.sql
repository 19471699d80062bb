-- Each day's twenty accounts with the most suspicious payments.
-- uses: finite_transfers, banded_payments
WITH accounts AS (
    SELECT (indexed_at AT TIME ZONE 'UTC')::DATE AS arrival_date, source_account,
        count(*) FILTER (band = 'HIGH') AS n_high, count(*) FILTER (band = 'MEDIUM') AS n_medium,
        max(outlier_score) AS max_score, first(row_id ORDER BY outlier_score DESC, row_id) AS top_row_id,
        coalesce(fsum(amount), 0) AS flagged_amount
    FROM finite_transfers JOIN banded_payments USING (row_id)
    WHERE model_version = 'v3' AND band <> 'LOW' AND source_account NOT IN ('', '-1')
    GROUP BY ALL
)
SELECT *, (row_number() OVER (PARTITION BY arrival_date ORDER BY n_high DESC, max_score DESC, top_row_id))::INTEGER AS rank_no
FROM accounts
QUALIFY rank_no <= 20
