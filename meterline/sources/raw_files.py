"""Readers and writers for raw files: trips as monthly Parquet partitions, zones as a single CSV."""

from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id, regexp_replace
from pyspark.sql.types import StructType

from meterline.schemas import FOLDER_COLUMNS, LANDED_TRIP, TRIP
from meterline.session import WRITE_SETTINGS, settings, use_utc
from meterline.sources import folders


def write_trip_folders(trips: DataFrame, raw_dir: str) -> None:
    """Export landed trips as `green/puYear=Y/puMonth=M/*.parquet`. Fails if `green` exists."""
    with settings(trips.sparkSession, WRITE_SETTINGS):
        trips.write.partitionBy(*FOLDER_COLUMNS).parquet(
            f"{raw_dir}/green", compression="snappy"
        )


def read_trip_files(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Read the 23 trip columns from only the files matching `green/puYear=*/puMonth=*/*.parquet`.

    The pattern is a filter on the file path, which Spark applies to its parallel listing, so other
    files are never opened. A glob would be expanded serially and would descend into a directory
    whose name ends in `.parquet`.
    """
    use_utc(spark)
    root = folders.qualify_path(spark, f"{raw_dir}/green")
    depth = urlsplit(root, allow_fragments=False).path.count("/")
    root_pattern = rf"\A[^:]+:(//[^/]*)?(/[^/]+){{{depth}}}"
    pattern = root_pattern + r"/puYear=[^/]*/puMonth=[^/]*/[^/]*\.parquet\z"
    trips = spark.read.schema(TRIP).option("recursiveFileLookup", True).parquet(root)
    return trips.filter(col("_metadata.file_path").rlike(pattern)).select(*TRIP.names)


def read_trip_folders(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Read raw trips with the `puYear` and `puMonth` columns, which allow partition pruning."""
    use_utc(spark)
    schema = StructType(TRIP.fields + [LANDED_TRIP[name] for name in FOLDER_COLUMNS])
    return spark.read.schema(schema).parquet(f"{raw_dir}/green")


def write_lookup_file(lines: DataFrame, output_dir: str) -> None:
    """Write lookup lines, in order, to a single UTF-8 file in a new directory."""
    lines.repartition(1).sortWithinPartitions("line_no").select("line_text").write.text(
        output_dir
    )


def read_lookup_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file's lines without line endings; `line_no` increases in file order."""
    return spark.read.text(path, lineSep="\n").select(
        monotonically_increasing_id().alias("line_no"),
        regexp_replace("value", r"\r\z", "").alias("line_text"),
    )
