SELECT paymentType AS payment_type_key, count(*) AS trip_count,
       round(favg(totalAmount)::DECIMAL(18, 9), 2)::DOUBLE AS avg_amount
FROM {{valid_trips}}
GROUP BY 1
ORDER BY 2 DESC
