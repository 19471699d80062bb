-- The stored snapshot after the accounts with recent payments are refreshed.
-- uses: flat_snapshot, velocity_snapshot
WITH changed AS (
    SELECT * RENAME (as_of AS refreshed_at) FROM velocity_snapshot
    WHERE source_account IN (
        SELECT source_account FROM transfers
        WHERE event_ts >= TIMESTAMPTZ '2025-03-16 09:00:00Z' AND event_ts < TIMESTAMPTZ '2025-03-17 09:00:10Z'
    )
)
SELECT *, if(source_account IN (SELECT source_account FROM flat_snapshot), 'updated', 'inserted') AS merge_action
FROM changed
UNION ALL
SELECT *, 'kept' FROM flat_snapshot ANTI JOIN changed USING (source_account)
