WITH winners AS {{winning_revisions}}
SELECT * EXCLUDE (puYear, puMonth, sourceFile, landedAt, trip_key),
       NULL::DOUBLE AS congestionSurcharge, NULL::BIGINT AS revision_id
FROM {{keyed_trips}} ANTI JOIN winners USING (trip_key)
UNION ALL BY NAME
SELECT * EXCLUDE (batch_date, issued_at, is_deleted, trip_key) FROM winners WHERE NOT is_deleted
