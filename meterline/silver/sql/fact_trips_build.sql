WITH valid AS (SELECT *, 1 AS carried FROM {{valid_trips}})
SELECT * EXCLUDE (carried) FROM {{numbered_rows}}
