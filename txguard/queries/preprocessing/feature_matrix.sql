-- Every payment's vector under the stored version v3.
-- uses: payment_vectors
SELECT row_id, features FROM payment_vectors WHERE model_version = 'v3'
