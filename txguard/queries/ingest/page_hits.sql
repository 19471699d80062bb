-- Every element of an export page's list of hits, and the document it holds.
SELECT page_id, element_no, element -> '$._source' AS document
FROM (
    SELECT page_id, (generate_subscripts(elements, 1) - 1)::INTEGER AS element_no, unnest(elements) AS element
    FROM (SELECT *, CASE WHEN json_valid(body) THEN json_extract(body, '$.hits.hits[*]') END AS elements
          FROM (SELECT DISTINCT * FROM export_pages))
)
