-- Null, empty and non-finite values per arrival date and field.
WITH texts AS (
    SELECT (indexed_at AT TIME ZONE 'UTC')::DATE AS arrival_date, COLUMNS(* EXCLUDE (row_id, indexed_at))::VARCHAR
    FROM transfers
)
SELECT arrival_date, column_name,
    count(*) AS n_rows,
    count(*) - count(content) AS n_null,
    count(*) FILTER (content = '') AS n_empty,
    count(*) FILTER (column_name IN ('amount', 'fee', 'latitude', 'longitude')
                     AND NOT isfinite(TRY_CAST(content AS DOUBLE))) AS n_non_finite,
    (n_rows - n_null - n_empty - n_non_finite) / n_rows AS usable_share
FROM texts UNPIVOT INCLUDE NULLS (content FOR column_name IN (COLUMNS(* EXCLUDE (arrival_date))))
GROUP BY arrival_date, column_name
