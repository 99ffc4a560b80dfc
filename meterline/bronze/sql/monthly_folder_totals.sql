-- What each monthly folder holds, however its rows are spread over files.
SELECT puYear, puMonth, count(*) AS row_count, count(DISTINCT sourceFile) AS source_files,
       coalesce(fsum(totalAmount), 0) AS total_amount
FROM green_trips
GROUP BY ALL
