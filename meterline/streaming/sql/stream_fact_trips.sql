WITH valid AS (SELECT *, message_id AS carried FROM {{valid_messages}})
SELECT * RENAME (carried AS message_id) FROM {{measured_rows}}
