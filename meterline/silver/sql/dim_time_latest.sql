SELECT * FROM {{dim_time_build}} ORDER BY 1 DESC LIMIT 10
