WITH folders AS (
    SELECT puYear, puMonth, count(*) AS folder_rows, row_number() OVER (ORDER BY puYear, puMonth) AS n
    FROM green_trips GROUP BY puYear, puMonth
), shares AS (
    SELECT n, column_name, coalesce('=' || value, 'null') AS value, count(*) / folder_rows AS share
    FROM {{categorical_cells}} JOIN folders USING (puYear, puMonth)
    GROUP BY 1, 2, 3, folder_rows
)
SELECT puYear, puMonth, column_name,
       fsum(abs(coalesce(later.share, 0) - coalesce(earlier.share, 0))) / 2 AS drift,
       count(*) FILTER (earlier.share IS NULL) AS new_values,
       count(*) FILTER (later.share IS NULL) AS lost_values
FROM shares AS later
FULL JOIN (SELECT * REPLACE (n + 1 AS n) FROM shares) AS earlier USING (n, column_name, value)
JOIN folders USING (n)
WHERE n > 1
GROUP BY ALL
