SELECT * EXCLUDE (puYear, puMonth, sourceFile, landedAt) FROM green_trips
