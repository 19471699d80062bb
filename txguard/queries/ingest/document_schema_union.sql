-- Every top-level key of the exported documents, counted by JSON type.
-- uses: page_hits
WITH objects AS (
    SELECT document FROM page_hits WHERE json_type(document) = 'OBJECT'
), members AS (
    SELECT unnest(json_keys(document)) AS field_name, unnest(json_type(document, '$.*')) AS kind FROM objects
)
SELECT field_name,
    count(*) FILTER (kind = 'VARCHAR') AS n_text,
    count(*) FILTER (kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) AS n_number,
    count(*) FILTER (kind = 'BOOLEAN') AS n_boolean,
    count(*) FILTER (kind IN ('OBJECT', 'ARRAY')) AS n_nested,
    count(*) FILTER (kind = 'NULL') AS n_null,
    (SELECT count(*) FROM objects) - count(*) AS n_absent
FROM members
GROUP BY field_name
