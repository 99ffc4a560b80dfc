SELECT column_name,
       row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value NULLS FIRST)::INTEGER
           AS value_rank,
       value, count(*) AS row_count, count(*) / (SELECT count(*) FROM green_trips) AS share
FROM {{categorical_cells}}
GROUP BY column_name, value
QUALIFY value_rank <= 10
