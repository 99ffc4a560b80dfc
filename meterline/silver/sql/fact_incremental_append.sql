WITH valid AS (
    SELECT *, IF(landedAt < TIMESTAMP '2017-01-01', 1, 2) AS carried FROM {{valid_trips}}
)
SELECT * EXCLUDE (carried), carried AS load_no FROM {{numbered_rows}}
