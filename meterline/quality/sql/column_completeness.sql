SELECT puYear, puMonth, column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
       count(*) FILTER (trim(value, ' ') = '') AS blank_count, count(value) / count(*) AS completeness
FROM {{trip_cells}}
GROUP BY ALL
