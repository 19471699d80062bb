-- The rows of the last load, and the older rows whose 24-hour window it enters.
-- uses: velocity_features
WITH marked AS (
    SELECT row_id, event_ts, coalesce(source_account, '-1') AS account,
        indexed_at >= TIMESTAMPTZ '2025-03-17 00:00:00Z' AS is_new
    FROM transfers
)
SELECT v.*, if(a.is_new, 'inserted', 'updated') AS merge_action
FROM marked a JOIN velocity_features v USING (row_id)
WHERE a.is_new OR EXISTS (
    FROM marked b
    WHERE b.is_new AND b.account = a.account
        AND b.event_ts >= a.event_ts - INTERVAL 24 HOUR AND (b.event_ts, b.row_id) < (a.event_ts, a.row_id)
)
