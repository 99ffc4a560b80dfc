-- The known codes of a trip record, with the labels that reports show for them.
SELECT * FROM (VALUES
    ('payment_type', 1, 'Credit Card', 'Credit card payment', 'Electronic'),
    ('payment_type', 2, 'Cash', 'Cash payment', 'Cash'),
    ('payment_type', 3, 'No Charge', 'No charge - ride was free', 'Other'),
    ('payment_type', 4, 'Dispute', 'Disputed fare', 'Other'),
    ('payment_type', 5, 'Unknown', 'Unknown payment method', 'Other'),
    ('payment_type', 6, 'Voided Trip', 'Trip was voided', 'Other'),
    ('vendor', 1, 'Creative Mobile Technologies', 'CMT', 'Yellow Cab'),
    ('vendor', 2, 'VeriFone Inc.', 'VTS', 'Yellow Cab'),
    ('vendor', 3, 'Other', 'Other', 'Other'),
    ('vendor', 4, 'Unknown', 'Unknown', 'Unknown'),
    ('rate_code', 1, 'Standard Rate', 'Standard metered fare', NULL),
    ('rate_code', 2, 'JFK', 'JFK Airport flat fare', NULL),
    ('rate_code', 3, 'Newark', 'Newark Airport flat fare', NULL),
    ('rate_code', 4, 'Nassau or Westchester', 'Nassau or Westchester rate', NULL),
    ('rate_code', 5, 'Negotiated Fare', 'Negotiated flat fare', NULL),
    ('rate_code', 6, 'Group Ride', 'Group ride rate', NULL),
    ('trip_type', 1, 'Street Hail', 'Street hail trip', NULL),
    ('trip_type', 2, 'Dispatch', 'Dispatch trip', NULL)
) AS labels(dimension, id, name, detail, category)
