-- The payments that are indexed more than once.
-- uses: finite_transfers
WITH versions AS (
    SELECT transfer_id, count(*) AS n_versions
    FROM (SELECT DISTINCT * EXCLUDE (row_id, indexed_at) FROM finite_transfers)
    GROUP BY transfer_id
)
SELECT transfer_id, count(*) AS n_rows, n_versions, min(row_id) AS first_row_id,
    list_sum(list(coalesce(amount, 0) ORDER BY row_id)[2:]) AS surplus_amount,
    max(indexed_at) AS last_indexed_at
FROM finite_transfers JOIN versions USING (transfer_id)
WHERE transfer_id <> ''
GROUP BY transfer_id, n_versions
HAVING n_rows > 1
