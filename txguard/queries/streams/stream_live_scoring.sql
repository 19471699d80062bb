-- Every document scored against the lookup of the minute it was received in.
-- uses: enrich_point_in_time, request_outcomes
SELECT * EXCLUDE (lookup)
FROM enrich_point_in_time JOIN request_outcomes USING (request_id, doc_no)
WHERE lookup = 'live' AND model_id = 'v3'
