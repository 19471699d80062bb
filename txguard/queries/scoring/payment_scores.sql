-- Every payment's way through every stored tree: raw and normalised isolation score, and the surrogate's prediction.
-- uses: payment_vectors, stored_nodes
WITH RECURSIVE entries AS MATERIALIZED (
    SELECT model_version, row_id, generate_subscripts(features, 1) AS slot, unnest(features) AS x FROM payment_vectors
), walk AS (
    SELECT row_id, 0 AS steps, node.* FROM payment_vectors JOIN stored_nodes node USING (model_version) WHERE node_no = 0
    UNION ALL
    SELECT row_id, steps + 1, child.*
    FROM (
        SELECT row_id, steps, tree_id, if(x <= split_value, left_no, right_no) AS node_no
        FROM walk JOIN entries USING (model_version, row_id, slot)
    )
    LEFT JOIN stored_nodes child USING (tree_id, node_no)
), raw AS (
    SELECT model_version, row_id,
        fsum(steps + if(n_rows <= 2, n_rows - 1,
                        2 * (ln(greatest(n_rows - 1, 1)) + 0.5772156649015329) - 2 * (n_rows - 1) / n_rows))
            FILTER (model_kind = 'isolation') / count(*) FILTER (model_kind = 'isolation') AS path_length,
        -pow(2, -path_length / (2 * (ln(255) + 0.5772156649015329) - 2 * 255 / 256)) AS raw_score,
        favg(mean_value) AS prediction
    FROM walk
    WHERE slot IS NULL
    GROUP BY model_version, row_id
)
SELECT model_version, row_id, raw_score, prediction,
    max(raw_score) OVER version - min(raw_score) OVER version AS spread,
    if(spread < 1e-12, 0, round((max(raw_score) OVER version - raw_score) / spread, 9)) AS outlier_score
FROM raw
WINDOW version AS (PARTITION BY model_version)
