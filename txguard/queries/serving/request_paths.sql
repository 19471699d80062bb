-- Every node that a document passes in the stored surrogate trees.
-- uses: request_vectors, stored_nodes
WITH RECURSIVE entries AS MATERIALIZED (
    SELECT model_version, lookup, request_id, doc_no, generate_subscripts(features, 1) AS slot, unnest(features) AS x
    FROM request_vectors
), walk AS (
    SELECT lookup, request_id, doc_no, NULL::INTEGER AS parent_no, node.*
    FROM request_vectors JOIN stored_nodes node USING (model_version)
    WHERE node_no = 0 AND model_kind = 'surrogate'
    UNION ALL
    SELECT lookup, request_id, doc_no, parent_no, child.*
    FROM (
        SELECT lookup, request_id, doc_no, tree_id, walk.node_no AS parent_no,
            if(x <= split_value, left_no, right_no) AS node_no
        FROM walk JOIN entries USING (model_version, lookup, request_id, doc_no, slot)
    )
    LEFT JOIN stored_nodes child USING (tree_id, node_no)
)
SELECT lookup, request_id, doc_no, model_version, tree_id, parent_no, mean_value, slot IS NULL AS is_leaf FROM walk
