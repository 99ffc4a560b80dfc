SELECT column_name, value AS orphan_value, count(*) AS row_count,
       min(landedAt) AS first_landed, max(landedAt) AS last_landed
FROM {{referring_cells}} ANTI JOIN {{dimension_keys}} USING (column_name, key)
WHERE value IS NOT NULL
GROUP BY ALL
