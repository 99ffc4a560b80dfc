WITH cells AS MATERIALIZED {{categorical_cells}}, joint AS (
    SELECT a.column_name AS determinant, b.column_name AS dependent, a.value, count(*) AS n
    FROM cells AS a JOIN cells AS b ON a.row_no = b.row_no AND a.column_name <> b.column_name
    GROUP BY 1, 2, 3, b.value
), modes AS (
    SELECT column_name AS dependent, max(n) AS mode_rows, sum(n) AS all_rows
    FROM (SELECT column_name, value, count(*) AS n FROM cells GROUP BY ALL) GROUP BY 1
)
SELECT determinant, dependent, sum(n)::BIGINT AS agreeing_rows, sum(n) / all_rows AS strength,
       mode_rows / all_rows AS baseline
FROM (SELECT determinant, dependent, value, max(n) AS n FROM joint GROUP BY ALL)
JOIN modes USING (dependent)
GROUP BY determinant, dependent, mode_rows, all_rows
