-- The slots of a freshly fitted vector.
-- uses: fit_numeric_scaler, fit_categories
SELECT (row_number() OVER (ORDER BY section, feature_no, slot_no) - 1)::INTEGER AS vector_no, raw_name,
    replace(translate(raw_name, '[] ', '___'), '''', '') AS feature_name
FROM (
    SELECT 0 AS section, feature_no, 0 AS slot_no, 'num__' || feature AS raw_name FROM fit_numeric_scaler
    UNION
    SELECT 1, feature_no, slot_no, 'cat__' || feature || '_' || if(infrequent, 'infrequent', category) FROM fit_categories
)
