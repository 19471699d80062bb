-- Decisions under the stored snapshot against those under the live lookup.
-- uses: request_outcomes
SELECT frozen.band AS frozen_band, fresh.band AS fresh_band, count(*) AS n_docs,
    coalesce(fsum(amount), 0) AS amount_sum, avg(fresh.outlier_score - frozen.outlier_score) AS mean_score_change
FROM unwrap_requests
JOIN request_outcomes frozen USING (request_id, doc_no)
JOIN request_outcomes fresh USING (request_id, doc_no, model_id)
WHERE model_id = 'v3' AND frozen.lookup = 'stored' AND fresh.lookup = 'live'
GROUP BY ALL
