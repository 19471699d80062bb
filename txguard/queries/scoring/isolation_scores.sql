-- Every payment's score under the stored version v3.
-- uses: payment_scores
SELECT row_id, raw_score, outlier_score FROM payment_scores WHERE model_version = 'v3'
