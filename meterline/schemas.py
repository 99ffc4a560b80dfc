"""Input schemas and trip column groups shared across jobs."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _fields(**types: DataType) -> list[StructField]:
    return [StructField(name, data_type) for name, data_type in types.items()]


# The 23 columns of a trip record. Names, order and types match the meter source files.
TRIP = StructType(
    _fields(
        vendorID=IntegerType(),
        lpepPickupDatetime=TimestampType(),
        lpepDropoffDatetime=TimestampType(),
        passengerCount=IntegerType(),
        tripDistance=DoubleType(),
        puLocationId=StringType(),
        doLocationId=StringType(),
        pickupLongitude=DoubleType(),
        pickupLatitude=DoubleType(),
        dropoffLongitude=DoubleType(),
        dropoffLatitude=DoubleType(),
        rateCodeID=IntegerType(),
        storeAndFwdFlag=StringType(),
        paymentType=IntegerType(),
        fareAmount=DoubleType(),
        extra=DoubleType(),
        mtaTax=DoubleType(),
        improvementSurcharge=StringType(),
        tipAmount=DoubleType(),
        tollsAmount=DoubleType(),
        ehailFee=DoubleType(),
        totalAmount=DoubleType(),
        tripType=IntegerType(),
    )
)
TRIP_COLUMNS = tuple(TRIP.names)

# Trips have no ID. Revisions and refunds match on this natural key, using null-safe equality.
TRIP_KEY = (
    "vendorID",
    "lpepPickupDatetime",
    "lpepDropoffDatetime",
    "puLocationId",
    "doLocationId",
)

# Trip columns that hold codes or labels, as opposed to measurements.
CATEGORICAL_COLUMNS = (
    "vendorID",
    "passengerCount",
    "puLocationId",
    "doLocationId",
    "rateCodeID",
    "storeAndFwdFlag",
    "paymentType",
    "improvementSurcharge",
    "tripType",
)

# Year and month partition columns of the raw trip files.
FOLDER_COLUMNS = ("puYear", "puMonth")

LANDED_TRIP = StructType(
    TRIP.fields
    + _fields(
        puYear=IntegerType(),
        puMonth=IntegerType(),
        sourceFile=StringType(),
        landedAt=TimestampType(),
    )
)

TRIP_REVISION = StructType(
    _fields(
        revision_id=LongType(),
        batch_date=DateType(),
        issued_at=TimestampType(),
        is_deleted=BooleanType(),
    )
    + TRIP.fields
    + _fields(congestionSurcharge=DoubleType())
)

TRIP_MESSAGE = StructType(
    _fields(message_id=LongType(), received_at=TimestampType()) + TRIP.fields
)

UPLOAD_LINE = StructType(
    _fields(
        line_id=LongType(),
        upload_id=LongType(),
        uploaded_at=TimestampType(),
        payload=StringType(),
    )
)

ZONE = StructType(
    _fields(
        LocationID=LongType(),
        Borough=StringType(),
        Zone=StringType(),
        service_zone=StringType(),
    )
)

FILE_LINE = StructType(_fields(line_no=LongType(), line_text=StringType()))

ZONE_GRANT = StructType(_fields(principal=StringType(), location_id=LongType()))
