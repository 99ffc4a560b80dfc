-- The one revision that counts for each trip key.
SELECT * FROM {{keyed_revisions}}
QUALIFY row_number() OVER (PARTITION BY trip_key ORDER BY issued_at DESC, revision_id DESC) = 1
