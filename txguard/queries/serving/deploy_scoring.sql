-- Every document scored against a fresh snapshot.
-- uses: enrich_from_fresh_snapshot, request_outcomes
SELECT * EXCLUDE (lookup)
FROM enrich_from_fresh_snapshot
JOIN (SELECT request_id, doc_no, transfer_id FROM unwrap_requests) USING (request_id, doc_no)
JOIN request_outcomes USING (request_id, doc_no)
WHERE lookup = 'fresh' AND model_id = 'v3'
