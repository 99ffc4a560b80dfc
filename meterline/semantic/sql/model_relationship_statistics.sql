WITH used AS (
    SELECT column_name, key, count(*) AS n FROM {{referring_cells}} GROUP BY ALL
), listed AS {{dimension_keys}}
SELECT column_name, count(listed.key) AS dimension_keys, count(used.key) AS used_keys,
       count(used.key) FILTER (listed.key IS NULL) AS missing_keys,
       sum(IF(used.key IS NOT NULL AND listed.key IS NULL, n, 0))::BIGINT AS missing_rows,
       count(listed.key) FILTER (used.key IS NULL) AS unused_keys,
       sum(IF(used.key IS NULL, coalesce(n, 0), 0))::BIGINT AS null_rows,
       max(IF(used.key IS NULL, 0, n)) AS max_rows_per_key
FROM used
FULL JOIN listed USING (column_name, key)
FULL JOIN (SELECT unnest(['puLocationId', 'doLocationId']) AS column_name) USING (column_name)
GROUP BY column_name
