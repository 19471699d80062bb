-- The ten highest scores.
-- uses: rescore_history
SELECT (row_number() OVER (ORDER BY outlier_score DESC, row_id))::INTEGER AS rank_no,
    row_id, transfer_id, amount, channel, source_bic, destination_bic, device_id, outlier_score, band, rule_hit
FROM rescore_history
QUALIFY rank_no <= 10
