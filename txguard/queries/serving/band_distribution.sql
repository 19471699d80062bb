-- Scored documents per date, channel and band.
-- uses: score_request_batch
SELECT *, n_docs / sum(n_docs) OVER (PARTITION BY request_date, channel) AS band_share
FROM (
    SELECT (received_at AT TIME ZONE 'UTC')::DATE AS request_date, coalesce(nullif(s.channel, ''), 'UNKNOWN') AS channel,
        band, count(*) AS n_docs, coalesce(fsum(s.amount), 0) AS amount_sum
    FROM score_request_batch s JOIN unwrap_requests USING (request_id, doc_no)
    GROUP BY ALL
)
