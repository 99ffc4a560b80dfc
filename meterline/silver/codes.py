"""The four lookup dimensions that map trip record codes to labels."""

from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_date, lit, zeroifnull

from meterline.operators.reshape import explode_records, union_all
from meterline.session import run_concurrently
from meterline.sources.literals import create_literal_df
from meterline.sources.warehouse import Warehouse


@dataclass(frozen=True)
class CodeList:
    """Reference data for one code column. Each row starts with the code and its name."""

    name: str
    trip_column: str
    other_columns: str
    rows: tuple[tuple, ...]

    @property
    def table(self) -> str:
        """The name of the published dimension table."""
        return f"dim_{self.name}"

    @property
    def id_column(self) -> str:
        """The dimension's primary key column."""
        return f"{self.name}_id"

    @property
    def name_column(self) -> str:
        """The dimension's main label column."""
        return f"{self.name}_name"

    @property
    def fact_column(self) -> str:
        """The foreign key column in the fact table."""
        return f"{self.name}_key"


# Trip record codes and their report labels.
PAYMENT_TYPES = CodeList(
    "payment_type",
    "paymentType",
    "payment_type_description string, payment_category string",
    (
        (1, "Credit Card", "Credit card payment", "Electronic"),
        (2, "Cash", "Cash payment", "Cash"),
        (3, "No Charge", "No charge - ride was free", "Other"),
        (4, "Dispute", "Disputed fare", "Other"),
        (5, "Unknown", "Unknown payment method", "Other"),
        (6, "Voided Trip", "Trip was voided", "Other"),
    ),
)
VENDORS = CodeList(
    "vendor",
    "vendorID",
    "vendor_abbreviation string, vendor_type string",
    (
        (1, "Creative Mobile Technologies", "CMT", "Yellow Cab"),
        (2, "VeriFone Inc.", "VTS", "Yellow Cab"),
        (3, "Other", "Other", "Other"),
        (4, "Unknown", "Unknown", "Unknown"),
    ),
)
RATE_CODES = CodeList(
    "rate_code",
    "rateCodeID",
    "rate_code_description string, flat_fare_amount double",
    (
        (1, "Standard Rate", "Standard metered fare", 0.0),
        (2, "JFK", "JFK Airport flat fare", 52.0),
        (3, "Newark", "Newark Airport flat fare", 0.0),
        (4, "Nassau or Westchester", "Nassau or Westchester rate", 0.0),
        (5, "Negotiated Fare", "Negotiated flat fare", 0.0),
        (6, "Group Ride", "Group ride rate", 0.0),
    ),
)
TRIP_TYPES = CodeList(
    "trip_type",
    "tripType",
    "trip_type_description string",
    (
        (1, "Street Hail", "Street hail trip"),
        (2, "Dispatch", "Dispatch trip"),
    ),
)
AIRPORT_RATE_CODES = (2, 3)

CODE_LISTS = (PAYMENT_TYPES, VENDORS, RATE_CODES, TRIP_TYPES)

# Common names for the string columns when the four dimensions are unioned.
_COMMON_LABELS = ("name", "detail", "category")


def build_code_dimension(
    spark: SparkSession, codes: CodeList, run_date: date | None = None
) -> DataFrame:
    """Build a dimension with audit columns from a code list. `run_date` defaults to today."""
    schema = f"{codes.id_column} int, {codes.name_column} string, {codes.other_columns}"
    audit_columns = {"created_date": lit(run_date) if run_date else current_date()}
    if codes is RATE_CODES:
        audit_columns["is_airport_rate"] = col(codes.id_column).isin(
            *AIRPORT_RATE_CODES
        )
    else:
        audit_columns["is_active"] = lit(True)
    return create_literal_df(spark, codes.rows, schema).withColumns(audit_columns)


def publish_code_dimensions(silver: Warehouse, run_date: date | None = None) -> None:
    """Overwrite the four code dimensions, writing each as a single file."""

    def publish(codes: CodeList) -> None:
        silver.replace(
            codes.table, build_code_dimension(silver.spark, codes, run_date).coalesce(1)
        )

    run_concurrently(silver.spark, *[partial(publish, codes) for codes in CODE_LISTS])


def count_code_usage(silver: Warehouse, trips: DataFrame) -> DataFrame:
    """Union the published code dimensions and count the trip rows that use each code."""
    all_codes = union_all(
        _to_common_schema(silver.table(codes.table), codes) for codes in CODE_LISTS
    )
    trip_codes = trips.select(
        explode_records(
            {"dimension": lit(codes.name), "id": col(codes.trip_column)}
            for codes in CODE_LISTS
        )
    )
    counts = trip_codes.groupBy("dimension", "id").count()
    extra_columns = ("flat_fare_amount", "created_date", "is_active", "is_airport_rate")
    return all_codes.join(counts, ["dimension", "id"], "left").select(
        "dimension",
        "id",
        *_COMMON_LABELS,
        *extra_columns,
        zeroifnull("count").alias("trip_rows"),
    )


def _to_common_schema(dimension: DataFrame, codes: CodeList) -> DataFrame:
    label_columns = [name for name, dtype in dimension.dtypes if dtype == "string"]
    rename_map = dict(zip(label_columns, _COMMON_LABELS, strict=False))
    rename_map[codes.id_column] = "id"
    return dimension.withColumnsRenamed(rename_map).withColumn(
        "dimension", lit(codes.name)
    )
