-- Every payment with its verdict under the stored version v3.
-- uses: finite_transfers, banded_payments
SELECT t.* EXCLUDE (indexed_at), outlier_score, rule_hit, band <> 'LOW' AS is_anomaly, band
FROM finite_transfers t JOIN banded_payments USING (row_id)
WHERE model_version = 'v3'
