SELECT * FROM {{daily_summary}} ORDER BY 1 DESC LIMIT 30
