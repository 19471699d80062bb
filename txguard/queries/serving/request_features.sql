-- Every document's vector under the stored version v3.
-- uses: request_vectors
SELECT request_id, doc_no, features FROM request_vectors WHERE lookup = 'stored' AND model_version = 'v3'
