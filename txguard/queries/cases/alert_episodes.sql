-- Runs of an account's rule hits that are at most five minutes apart.
-- uses: finite_transfers, rule_hits
WITH hits AS (
    SELECT row_id, event_ts, amount, coalesce(source_account, '-1') AS account,
        coalesce(event_ts > lag(event_ts) OVER (PARTITION BY account ORDER BY event_ts, row_id) + INTERVAL 5 MINUTE, true)
            AS is_first
    FROM finite_transfers JOIN rule_hits USING (row_id)
    WHERE rule_hit = 1
), numbered AS (
    SELECT *, count(*) FILTER (is_first) OVER (PARTITION BY account ORDER BY event_ts, row_id) AS episode FROM hits
)
SELECT min(row_id) FILTER (is_first) AS first_row_id, account AS source_account, min(event_ts) AS started_at,
    max(event_ts) AS ended_at, count(*) AS n_hits, coalesce(fsum(amount), 0) AS amount_sum
FROM numbered
GROUP BY account, episode
