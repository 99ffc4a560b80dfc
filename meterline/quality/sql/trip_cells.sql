-- One row per trip row and trip column, with the value as text.
SELECT *
FROM (
    SELECT puYear, puMonth, landedAt, row_number() OVER () AS row_no,
           COLUMNS(* EXCLUDE (puYear, puMonth, sourceFile, landedAt))::VARCHAR
    FROM green_trips
) UNPIVOT INCLUDE NULLS (value FOR column_name IN (* EXCLUDE (puYear, puMonth, landedAt, row_no)))
