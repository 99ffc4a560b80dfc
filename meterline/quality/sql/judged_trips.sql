-- Every trip row with the rules that it breaks, separated by commas.
SELECT *, concat_ws(',',
    IF(seconds IS NULL, 'time', NULL),
    IF(seconds NOT BETWEEN 1 AND 28799, 'duration', NULL),
    IF(tripDistance > 0 AND tripDistance < 100, NULL, 'distance'),
    IF(totalAmount > 0 AND totalAmount < 1000, NULL, 'amount')) AS reasons
FROM {{zoned_trips}}
