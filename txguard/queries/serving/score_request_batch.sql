-- Every document scored against the stored snapshot.
-- uses: enrich_requests, request_outcomes
SELECT * EXCLUDE (matched, lookup)
FROM enrich_requests JOIN request_outcomes USING (request_id, doc_no)
WHERE lookup = 'stored' AND model_id = 'v3'
