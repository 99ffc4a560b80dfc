WITH given AS (
    SELECT *,
           CASE WHEN json_type = 'number' OR json_type = 'string'
                     AND regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+) *')
                THEN TRY_CAST(text AS DOUBLE) END AS number
    FROM {{upload_fields}} JOIN {{trip_column_names}} ON field_name = column_name
    WHERE json_type <> 'null'
), typed AS (
    SELECT line_id, field_name,
           IF(column_type = 'INTEGER', TRY_CAST(trunc(number) AS INTEGER), NULL) AS whole,
           IF(column_type = 'DOUBLE' AND isfinite(number), number, NULL) AS real,
           IF(column_type = 'VARCHAR' AND json_type NOT IN ('object', 'array'), text, NULL) AS label,
           IF(column_type = 'TIMESTAMP'
              AND regexp_full_match(text, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?'),
              TRY_CAST(text AS TIMESTAMP), NULL) AS moment
    FROM given
), lines AS (
    SELECT line_id,
           map(list(field_name), list(struct_pack(whole, real, label, moment))) AS f,
           count(*) - count(whole) - count(real) - count(label) - count(moment) AS failed
    FROM typed GROUP BY line_id
)
SELECT line_id,
       f['vendorID'].whole AS vendorID,
       f['lpepPickupDatetime'].moment AS lpepPickupDatetime,
       f['lpepDropoffDatetime'].moment AS lpepDropoffDatetime,
       f['passengerCount'].whole AS passengerCount,
       f['tripDistance'].real AS tripDistance,
       f['puLocationId'].label AS puLocationId,
       f['doLocationId'].label AS doLocationId,
       f['pickupLongitude'].real AS pickupLongitude,
       f['pickupLatitude'].real AS pickupLatitude,
       f['dropoffLongitude'].real AS dropoffLongitude,
       f['dropoffLatitude'].real AS dropoffLatitude,
       f['rateCodeID'].whole AS rateCodeID,
       f['storeAndFwdFlag'].label AS storeAndFwdFlag,
       f['paymentType'].whole AS paymentType,
       f['fareAmount'].real AS fareAmount,
       f['extra'].real AS extra,
       f['mtaTax'].real AS mtaTax,
       f['improvementSurcharge'].label AS improvementSurcharge,
       f['tipAmount'].real AS tipAmount,
       f['tollsAmount'].real AS tollsAmount,
       f['ehailFee'].real AS ehailFee,
       f['totalAmount'].real AS totalAmount,
       f['tripType'].whole AS tripType,
       CAST(coalesce(failed, 0) AS INTEGER) AS failed_fields
FROM {{upload_objects}} LEFT JOIN lines USING (line_id)
