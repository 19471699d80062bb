-- Every element of a request's list, and the document it holds, wrapped or not.
SELECT request_id, received_at, element_no, json_exists(element, '$._source') AS wrapped,
    CASE WHEN wrapped THEN element -> '$._source' ELSE element END AS document
FROM (
    SELECT request_id, received_at, (generate_subscripts(elements, 1) - 1)::INTEGER AS element_no, unnest(elements) AS element
    FROM (SELECT *, CASE WHEN json_valid(body) THEN json_extract(body, '$.docs[*]') END AS elements
          FROM (SELECT DISTINCT * FROM score_requests))
)
