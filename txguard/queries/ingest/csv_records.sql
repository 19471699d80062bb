-- Every line but the headers, split into fields, with its file's column names and whether it is sound.
WITH split AS (
    SELECT *, regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1) AS raw FROM csv_lines
), parsed AS (
    SELECT line_id, file_name,
        CASE WHEN line_text <> '' AND array_to_string(raw, ',') = line_text
             THEN [nullif(if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field), '') FOR field IN raw]
        END AS fields
    FROM split
)
SELECT line_id, file_name, fields, first_value(fields) OVER file AS header,
    coalesce(len(fields) = len(header), false) AS is_sound
FROM parsed
WINDOW file AS (PARTITION BY file_name ORDER BY line_id)
QUALIFY row_number() OVER file > 1
