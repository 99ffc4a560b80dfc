"""Readers for input tables, each a Parquet file or directory at `<data_dir>/<name>.parquet`.

All reads use an explicit schema. This skips schema inference from the file footers and interprets
the files' timezone-naive timestamps as UTC.
"""

from pyspark.sql import DataFrame, SparkSession

from meterline import schemas
from meterline.functions.trips import valid_trips
from meterline.session import use_utc
from meterline.sources import folders

INPUT_SCHEMAS = {
    "green_trips": schemas.LANDED_TRIP,
    "trip_revisions": schemas.TRIP_REVISION,
    "trip_feed": schemas.TRIP_MESSAGE,
    "trip_uploads": schemas.UPLOAD_LINE,
    "taxi_zones": schemas.ZONE,
    "zone_file_lines": schemas.FILE_LINE,
    "zone_grants": schemas.ZONE_GRANT,
}


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a batch DataFrame."""
    use_utc(spark)
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all landed trips: the 23 trip columns plus source directory, file and arrival time."""
    return read_input(spark, data_dir, "green_trips")


def read_valid_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read trips that pass the fact table's validity filter, adding the silver column aliases."""
    return valid_trips(read_trips(spark, data_dir))


def read_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the zone lookup, one row per zone."""
    return read_input(spark, data_dir, "taxi_zones")


def stream_input(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a file stream, oldest file first."""
    use_utc(spark)
    reader = spark.readStream.schema(INPUT_SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = f"{data_dir}/{name}.parquet"
    if folders.is_file(spark, path):
        # The file stream source requires a directory or glob, so match a single file with a glob.
        path = f"{data_dir}/{{{name}.parquet}}"
    return reader.parquet(path)
