-- The stream gives every document the outcome that the batch job gives it.
-- uses: score_request_batch
SELECT s.*, received_at FROM score_request_batch s JOIN unwrap_requests USING (request_id, doc_no)
