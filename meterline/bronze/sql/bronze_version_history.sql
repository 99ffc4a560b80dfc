WITH versions AS (
    SELECT 0 AS version_no, NULL::DATE AS batch_date
    UNION SELECT dense_rank() OVER (ORDER BY batch_date), batch_date FROM trip_revisions
), winners AS (
    SELECT version_no, trip_key, revision_id, is_deleted, totalAmount
    FROM versions JOIN {{keyed_revisions}} AS revisions ON revisions.batch_date <= versions.batch_date
    QUALIFY row_number() OVER (PARTITION BY version_no, trip_key
                               ORDER BY issued_at DESC, revision_id DESC) = 1
), contents AS (
    SELECT version_no, trip_key, NULL AS revision_id, totalAmount
    FROM (FROM versions, {{keyed_trips}}) ANTI JOIN winners USING (version_no, trip_key)
    UNION ALL SELECT version_no, trip_key, revision_id, totalAmount FROM winners WHERE NOT is_deleted
), present AS (
    SELECT DISTINCT version_no, trip_key, revision_id, true AS found FROM contents
), changes AS (
    SELECT version_no,
           count(*) FILTER (earlier.found IS NULL) AS inserted_keys,
           count(*) FILTER (earlier.found AND later.found
                            AND later.revision_id IS DISTINCT FROM earlier.revision_id) AS updated_keys,
           count(*) FILTER (later.found IS NULL) AS deleted_keys
    FROM present AS later
    FULL JOIN (SELECT * REPLACE (version_no + 1 AS version_no) FROM present) AS earlier
        USING (version_no, trip_key)
    WHERE version_no > 0
    GROUP BY version_no
), totals AS (
    SELECT version_no, count(*) AS row_count, fsum(totalAmount) AS total_amount
    FROM contents GROUP BY version_no
)
SELECT version_no::INTEGER AS version_no, batch_date,
       coalesce(row_count, 0) AS row_count, coalesce(total_amount, 0) AS total_amount,
       coalesce(inserted_keys, 0) AS inserted_keys, coalesce(updated_keys, 0) AS updated_keys,
       coalesce(deleted_keys, 0) AS deleted_keys
FROM versions LEFT JOIN totals USING (version_no) LEFT JOIN changes USING (version_no)
