SELECT * EXCLUDE (line_no) FROM {{zone_records}}
