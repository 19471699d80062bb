-- Everything that the page, request and CSV loaders skip.
-- uses: page_hits, request_elements, csv_records
WITH bodies AS (
    SELECT 'export_pages' AS source_table, page_id AS source_id, body, '$.hits.hits' AS path FROM export_pages
    UNION
    SELECT 'score_requests', request_id, body, '$.docs' FROM score_requests
)
SELECT source_table, source_id, -1 AS element_no, if(json_valid(body), 'no_list', 'unreadable') AS reason
FROM bodies
WHERE CASE WHEN json_valid(body) THEN json_type(body, path) END IS DISTINCT FROM 'ARRAY'
UNION ALL
SELECT 'export_pages', page_id, element_no, 'not_object'
FROM page_hits WHERE json_type(document) IS DISTINCT FROM 'OBJECT'
UNION ALL
SELECT 'score_requests', request_id, element_no, 'not_object'
FROM request_elements WHERE json_type(document) IS DISTINCT FROM 'OBJECT'
UNION ALL
SELECT 'csv_lines', line_id, -1, 'bad_line' FROM csv_records WHERE NOT is_sound
