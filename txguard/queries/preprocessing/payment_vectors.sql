-- Every payment's vector under every stored version.
-- uses: numeric_values, category_values, stored_slots
WITH entries AS (
    SELECT model_version, row_id, slot, (coalesce(measure, median_value) - center_value) / scale_value AS x
    FROM numeric_values JOIN stored_slots USING (feature)
    UNION ALL
    SELECT model_version, row_id, slot, 1 FROM category_values JOIN stored_slots USING (feature, category)
), widths AS (
    SELECT model_version, max(slot) AS width FROM stored_slots GROUP BY model_version
), sparse AS (
    SELECT model_version, row_id, list(slot) AS slots, list(x) AS xs FROM entries GROUP BY ALL
)
SELECT model_version, row_id,
    [coalesce(xs[list_position(slots, slot)], 0) FOR slot IN generate_series(1, width)] AS features
FROM sparse JOIN widths USING (model_version)
