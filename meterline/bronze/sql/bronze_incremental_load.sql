SELECT * EXCLUDE (puYear, puMonth, sourceFile, landedAt),
       sourceFile AS source_file, landedAt AS landed_at,
       IF(landedAt < TIMESTAMP '2017-01-01', 1, 2) AS load_no
FROM green_trips
