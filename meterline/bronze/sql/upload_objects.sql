-- The upload lines that are one JSON object.
SELECT * FROM trip_uploads WHERE CASE WHEN json_valid(payload) THEN json_type(payload) END = 'OBJECT'
