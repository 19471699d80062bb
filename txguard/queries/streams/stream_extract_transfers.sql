-- The last exported version of every payment.
-- uses: extract_transfers
SELECT * FROM extract_transfers
WHERE transfer_id <> ''
QUALIFY row_number() OVER (PARTITION BY transfer_id ORDER BY page_id DESC, hit_no DESC) = 1
