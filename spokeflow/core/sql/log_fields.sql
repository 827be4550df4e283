-- The top-level fields of every object in the log. The last of repeated names wins.
SELECT seq, field.key AS field_name, field.value AS content,
       CASE field.type WHEN 'VARCHAR' THEN 'string' WHEN 'UBIGINT' THEN 'number'
            WHEN 'BIGINT' THEN 'number' WHEN 'DOUBLE' THEN 'number'
            ELSE lower(field.type) END AS json_type
FROM log_documents, json_each(document) field
WHERE json_type(document) = 'OBJECT'
QUALIFY row_number() OVER (PARTITION BY seq, field.key ORDER BY field.id DESC) = 1
