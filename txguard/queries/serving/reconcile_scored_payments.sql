-- Each payment's last indexed version beside its last scored one.
-- uses: finite_transfers, score_request_batch
WITH indexed AS (
    SELECT *, count(*) OVER (PARTITION BY transfer_id) AS n FROM finite_transfers WHERE transfer_id <> ''
    QUALIFY row_number() OVER (PARTITION BY transfer_id ORDER BY row_id DESC) = 1
), scored AS (
    SELECT s.*, count(*) OVER (PARTITION BY s.transfer_id) AS n
    FROM score_request_batch s JOIN unwrap_requests USING (request_id, doc_no)
    WHERE s.transfer_id <> ''
    QUALIFY row_number() OVER (PARTITION BY s.transfer_id ORDER BY received_at DESC, request_id DESC, doc_no DESC) = 1
)
SELECT transfer_id,
    CASE WHEN s.n IS NULL THEN 'unscored'
         WHEN i.n IS NULL THEN 'not_indexed'
         WHEN abs(i.amount - s.amount) > 0.005 OR (i.amount IS NULL) <> (s.amount IS NULL)
             OR i.source_account IS DISTINCT FROM s.source_account
             OR i.destination_account IS DISTINCT FROM s.destination_account THEN 'differs'
         ELSE 'agrees' END AS finding,
    coalesce(i.n, 0) AS n_indexed, coalesce(s.n, 0) AS n_scored,
    i.amount AS indexed_amount, s.amount AS scored_amount, band
FROM indexed i FULL JOIN scored s USING (transfer_id)
