-- The stream ends with the snapshot that the batch job builds.
-- uses: velocity_snapshot
SELECT * FROM velocity_snapshot
