-- The categories that the stored version v3 does not list.
-- uses: category_values
SELECT feature, category, count(*) AS n_rows, count(DISTINCT source_account) AS n_accounts,
    min(indexed_at) AS first_indexed_at, n_rows >= 10 AS earns_slot
FROM category_values
JOIN transfers USING (row_id)
ANTI JOIN (FROM category_params WHERE model_version = 'v3') USING (feature, category)
GROUP BY feature, category
