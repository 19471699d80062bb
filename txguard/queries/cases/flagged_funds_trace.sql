-- Every chain of payments, each within an hour of the one before, that starts at an account being emptied.
-- uses: rule_hits
WITH RECURSIVE usable AS (
    SELECT row_id, source_account, destination_account, event_ts, hit_amt_sum_2min AS is_start
    FROM transfers JOIN rule_hits USING (row_id)
    WHERE event_ts IS NOT NULL AND source_account NOT IN ('', '-1') AND destination_account NOT IN ('', '-1')
), reached AS (
    SELECT *, 0 AS hops, row_id AS origin_row_id FROM usable WHERE is_start
    UNION
    SELECT b.*, hops + 1, origin_row_id
    FROM reached a JOIN usable b ON b.source_account = a.destination_account
        AND b.event_ts > a.event_ts AND b.event_ts <= a.event_ts + INTERVAL 1 HOUR
)
SELECT * EXCLUDE (is_start) FROM reached
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY hops, origin_row_id) = 1
