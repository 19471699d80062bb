-- One current row per payment after the export is merged into the index.
-- uses: finite_transfers, stream_extract_transfers
WITH earlier AS (
    SELECT * EXCLUDE (row_id, indexed_at) FROM finite_transfers
    WHERE transfer_id <> ''
    QUALIFY row_id = max(row_id) OVER (PARTITION BY transfer_id)
), exported AS (
    (FROM earlier LIMIT 0) UNION ALL BY NAME SELECT * EXCLUDE (page_id, hit_no) FROM stream_extract_transfers
), changed AS (
    FROM exported EXCEPT FROM earlier
)
SELECT *, if(transfer_id IN (SELECT transfer_id FROM earlier), 'updated', 'inserted') AS merge_action FROM changed
UNION ALL
SELECT *, 'kept' FROM earlier ANTI JOIN changed USING (transfer_id)
