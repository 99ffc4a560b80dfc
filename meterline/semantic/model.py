"""The BI model's trips view and the default aggregates for its columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import call_function

from meterline.schemas import TRIP_COLUMNS

MODEL_VIEW = "model_trips"

# Default aggregate for each numeric column; timestamp and string columns have none. Coordinates
# and two of the code columns are summed to match existing reports on the model.
DEFAULT_AGGREGATES = {
    "vendorID": "count",
    "passengerCount": "sum",
    "tripDistance": "sum",
    "pickupLongitude": "sum",
    "pickupLatitude": "sum",
    "dropoffLongitude": "sum",
    "dropoffLatitude": "sum",
    "rateCodeID": "count",
    "paymentType": "sum",
    "fareAmount": "sum",
    "extra": "sum",
    "mtaTax": "sum",
    "tipAmount": "sum",
    "tollsAmount": "sum",
    "ehailFee": "sum",
    "totalAmount": "sum",
    "tripType": "sum",
}


def register_trips_view(trips: DataFrame, view_name: str = MODEL_VIEW) -> DataFrame:
    """Register the 23 trip columns as a temporary view and return it. No data is copied."""
    trips.select(*TRIP_COLUMNS).createOrReplaceTempView(view_name)
    return trips.sparkSession.table(view_name)


def default_summary(
    df: DataFrame, by: Sequence[str], aggregates: Mapping[str, str] = DEFAULT_AGGREGATES
) -> DataFrame:
    """Aggregate each group into `<aggregate>_<column>` columns, ordered by aggregate function."""
    return df.groupBy(*by).agg(
        *[
            call_function(aggregates[column], column).alias(
                f"{aggregates[column]}_{column}"
            )
            for column in sorted(aggregates, key=aggregates.get)
        ]
    )
