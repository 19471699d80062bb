-- Documents are scored by v2 before the switch and by v3 from then on.
-- uses: request_outcomes
SELECT request_id, doc_no, transfer_id, outlier_score, is_anomaly, band, model_id
FROM unwrap_requests JOIN request_outcomes USING (request_id, doc_no)
WHERE lookup = 'stored' AND model_id = if(received_at < TIMESTAMPTZ '2025-03-10 00:00:00Z', 'v2', 'v3')
