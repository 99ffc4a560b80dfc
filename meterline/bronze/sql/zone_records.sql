-- The zone file's records with their line numbers.
WITH split AS (
    SELECT line_no,
           list_transform(
               regexp_extract_all(',' || line_text, ',((?:"(?:[^"]|"")*"?)?[^,]*)', 1),
               lambda field: nullif(
                   replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"')
                   || regexp_replace(field, '^"(?:[^"]|"")*"?', ''), '')) AS fields
    FROM zone_file_lines
    WHERE line_no > (SELECT min(line_no) FROM zone_file_lines) AND trim(line_text, ' ') <> ''
)
SELECT line_no,
       TRY_CAST(regexp_extract(fields[1], '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS LocationID,
       fields[2] AS Borough, fields[3] AS Zone, fields[4] AS service_zone
FROM split
