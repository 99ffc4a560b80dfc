WITH items AS (
    SELECT 'vendor=' || vendorID AS a, 'payment=' || paymentType AS b, 'rate=' || rateCodeID AS c,
           'type=' || tripType AS d, 'passengers=' || passengerCount AS e,
           'zone=' || pickup_zone_id AS f, 'hour=' || hour_of_day AS g
    FROM {{valid_trips}}
), frequent AS (
    SELECT concat_ws(',', a, b, c, d, e, f, g) AS pattern,
           list_count([a, b, c, d, e, f, g])::INTEGER AS item_count,
           count(*) AS trip_count, count(*) / (SELECT count(*) FROM items) AS support
    FROM items
    GROUP BY CUBE (a, b, c, d, e, f, g)
    HAVING item_count = 7 - bit_count(grouping(a, b, c, d, e, f, g)) AND item_count > 0
       AND count(*) * 100 >= (SELECT count(*) FROM items)
)
SELECT p.* EXCLUDE (item), any_value(p.support) / product(single.support) AS lift
FROM (SELECT *, unnest(string_split(pattern, ',')) AS item FROM frequent) AS p
JOIN frequent AS single ON single.pattern = item
GROUP BY ALL
