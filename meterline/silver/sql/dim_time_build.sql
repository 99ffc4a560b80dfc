WITH instants(t) AS (
    SELECT lpepPickupDatetime FROM green_trips UNION SELECT lpepDropoffDatetime FROM green_trips
)
SELECT t AS datetime, t::DATE AS date,
       year(t)::INTEGER AS year, quarter(t)::INTEGER AS quarter, month(t)::INTEGER AS month,
       day(t)::INTEGER AS day, (dayofweek(t) + 1)::INTEGER AS dayofweek,
       week(t)::INTEGER AS weekofyear, hour(t)::INTEGER AS hour, minute(t)::INTEGER AS minute,
       dayname(t) AS dayname, monthname(t) AS monthname, strftime(t, '%Y-%m') AS yearmonth,
       isodow(t) >= 6 AS is_weekend, time_period, strftime(t, '%Y%m%d%H%M')::BIGINT AS time_key,
       strftime(t, '%m-%d') IN ('01-01', '07-04', '12-25')
           OR strftime(t, '%b %a') = 'Nov Thu' AND (day(t) - 1) // 7 = 3
           OR strftime(t, '%b %a') = 'May Mon' AND month(t + INTERVAL 7 DAY) = 6 AS is_holiday,
       'Q' || quarter(t) AS fiscal_quarter
FROM instants JOIN {{day_periods}} ON hour_of_day = hour(t)
