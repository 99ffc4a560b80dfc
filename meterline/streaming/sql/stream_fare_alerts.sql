WITH usual AS (
    SELECT rateCodeID AS rate_code_key, floor(tripDistance)::INTEGER AS whole_miles,
           median(totalAmount) AS usual_amount
    FROM {{valid_trips}} GROUP BY 1, 2 HAVING count(*) >= 5
)
SELECT message_id, rate_code_key, whole_miles, totalAmount AS total_amount, usual_amount
FROM {{valid_messages}} JOIN usual ON rate_code_key = rateCodeID AND whole_miles = floor(tripDistance)
WHERE totalAmount - 2 * usual_amount > 0.001
