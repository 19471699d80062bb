-- For each stored version, the slot of every numeric feature and every listed category, counted from 1.
SELECT *, dense_rank() OVER (
    PARTITION BY model_version ORDER BY category IS NOT NULL, feature_no, infrequent, if(infrequent, '', category)
) AS slot
FROM (
    SELECT *, 'num__' || feature AS feature_name FROM scaler_params
    UNION ALL BY NAME
    SELECT *, replace(translate('cat__' || feature || '_' || if(infrequent, 'infrequent', category), '[] ', '___'), '''', '')
        AS feature_name
    FROM category_params
)
