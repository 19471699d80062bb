-- The training matrix under parameters fitted on the same payments.
-- uses: fit_numeric_scaler, fit_categories
WITH numbers AS (
    SELECT row_id, list((coalesce(measure, median_value) - center_value) / scale_value ORDER BY feature_no) AS scaled
    FROM numeric_values JOIN fit_numeric_scaler USING (feature_no)
    GROUP BY row_id
), slots AS (
    SELECT *, (SELECT count(*) FROM fit_numeric_scaler) + dense_rank() OVER (ORDER BY feature_no, slot_no) - 1 AS vector_no
    FROM fit_categories
), ones AS (
    SELECT row_id, list(vector_no::INTEGER ORDER BY vector_no) AS active_slots
    FROM category_values JOIN slots USING (feature, category)
    GROUP BY row_id
)
SELECT * FROM numbers JOIN ones USING (row_id)
