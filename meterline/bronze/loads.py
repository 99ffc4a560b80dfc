"""Full loads of the bronze trip and zone tables from their raw files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, get, trim

from meterline.functions.numbers import integer_from_text
from meterline.functions.text import csv_fields
from meterline.operators.reshape import conform_to_schema
from meterline.schemas import TRIP, ZONE
from meterline.sources.raw_files import read_lookup_file, read_trip_files
from meterline.sources.warehouse import Warehouse

TRIPS = "trips"
ZONES = "taxi_zone_lookup"


def land_trips(bronze: Warehouse, trips: DataFrame, strict: bool = True) -> DataFrame:
    """Conform trips from any source to the 23-column schema and overwrite the bronze trip table."""
    return bronze.replace(TRIPS, conform_to_schema(trips, TRIP, strict))


def load_trips(bronze: Warehouse, raw_dir: str) -> DataFrame:
    """Overwrite the bronze trip table from the raw files, without a shuffle."""
    return land_trips(bronze, read_trip_files(bronze.spark, raw_dir))


def parse_zone_lines(lines: DataFrame) -> DataFrame:
    """Add the four typed zone columns to the lookup lines, dropping the header and blank lines.

    Lines with an unparseable ID are kept, with a null ID.
    """
    header_line_no = lines.agg(F.min("line_no")).scalar()
    records = lines.filter(
        (col("line_no") > header_line_no) & (trim("line_text") != "")
    )
    raw_columns = {
        name: get("_fields", position) for position, name in enumerate(ZONE.names)
    }
    return (
        records.withColumn("_fields", csv_fields(col("line_text")))
        .withColumns(
            raw_columns | {"LocationID": integer_from_text(raw_columns["LocationID"])}
        )
        .drop("_fields")
    )


def load_zones(bronze: Warehouse, csv_path: str) -> DataFrame:
    """Overwrite the bronze zone lookup table from its CSV file."""
    records = parse_zone_lines(read_lookup_file(bronze.spark, csv_path))
    return bronze.replace(ZONES, records.select(*ZONE.names))


def preview(table: DataFrame, columns: list[str], limit: int = 10) -> DataFrame:
    """Return the first `limit` rows of `columns`, sorted ascending with nulls last."""
    return table.select(*columns).orderBy(*map(asc_nulls_last, columns)).limit(limit)
