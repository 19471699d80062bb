-- The ten lowest accounts of the stored snapshot.
-- uses: flat_snapshot
SELECT * FROM flat_snapshot ORDER BY source_account LIMIT 10
