SELECT * EXCLUDE (trip_key), count(*) OVER (PARTITION BY trip_key) AS key_variants
FROM (
    SELECT * EXCLUDE (puYear, puMonth, sourceFile, landedAt),
           count(*) AS copies, min(landedAt) AS first_landed,
           first(sourceFile ORDER BY landedAt, sourceFile) AS first_file
    FROM {{keyed_trips}}
    GROUP BY ALL
)
