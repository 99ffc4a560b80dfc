WITH months AS (
    SELECT Borough AS borough, date_trunc('month', trip_date)::DATE AS month_start,
           count(*) AS trip_count, fsum(totalAmount) AS revenue
    FROM {{valid_trips}} LEFT JOIN taxi_zones ON LocationID = pickup_zone_id
    GROUP BY 1, 2
)
SELECT m.*,
       sum(m.revenue) OVER (PARTITION BY m.borough, year(m.month_start) ORDER BY m.month_start)
           AS ytd_revenue,
       m.revenue / last_month.revenue AS month_ratio, m.revenue / last_year.revenue AS year_ratio
FROM months AS m
LEFT JOIN months AS last_month ON last_month.borough IS NOT DISTINCT FROM m.borough
    AND last_month.month_start = m.month_start - INTERVAL 1 MONTH
LEFT JOIN months AS last_year ON last_year.borough IS NOT DISTINCT FROM m.borough
    AND last_year.month_start = m.month_start - INTERVAL 12 MONTH
