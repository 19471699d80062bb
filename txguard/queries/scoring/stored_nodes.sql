-- One row per node of the stored trees, with the slot that it tests.
-- uses: stored_slots
SELECT *
FROM (
    SELECT tree_id, model_version, model_kind, (generate_subscripts(nodes, 1) - 1)::INTEGER AS node_no,
        unnest(nodes, recursive := true)
    FROM model_trees
)
LEFT JOIN (SELECT DISTINCT model_version, feature_name, slot FROM stored_slots) USING (model_version, feature_name)
