-- One row per line and top-level field, with the value's JSON type and text.
SELECT DISTINCT ON (line_id, field_name)
       line_id, upload_id, uploaded_at, field.key AS field_name,
       CASE WHEN field.type = 'VARCHAR' THEN 'string'
            WHEN field.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(field.type) END AS json_type,
       field.value ->> '$' AS text
FROM {{upload_objects}}, json_each(payload) AS field
