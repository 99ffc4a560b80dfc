WITH typed AS (
    SELECT column_name, row_no, value,
           IF(column_type IN ('INTEGER', 'DOUBLE'), TRY_CAST(value AS DOUBLE), NULL) AS number,
           IF(column_type = 'TIMESTAMP', TRY_CAST(value AS TIMESTAMP), NULL) AS moment,
           IF(column_type = 'VARCHAR', value, NULL) AS text,
           CASE WHEN value IS NULL THEN 0 WHEN column_type = 'VARCHAR' THEN strlen(value)
                WHEN column_type = 'INTEGER' THEN 4 ELSE 8 END AS size
    FROM {{trip_column_names}} LEFT JOIN {{trip_cells}} USING (column_name)
)
SELECT column_name, count(row_no) AS row_count, count(row_no) - count(value) AS null_count,
       count(DISTINCT number) + count(DISTINCT moment) + count(DISTINCT text) AS distinct_count,
       min(number) AS min_number, max(number) AS max_number, min(moment) AS min_time,
       max(moment) AS max_time, min(text) AS min_text, max(text) AS max_text,
       sum(size)::BIGINT AS plain_bytes, sum(size) / nullif(sum(sum(size)) OVER (), 0) AS byte_share
FROM typed
GROUP BY column_name
