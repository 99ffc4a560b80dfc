"""Export input tables to scratch directories as raw files for bronze ingestion."""

from pyspark.sql import SparkSession

from meterline.sources.folders import create_scratch_dir
from meterline.sources.inputs import read_input, read_trips
from meterline.sources.raw_files import write_lookup_file, write_trip_folders


def export_raw_trips(spark: SparkSession, data_dir: str) -> str:
    """Write the trips as a directory tree of raw files, and return its path."""
    raw_dir = create_scratch_dir(spark)
    write_trip_folders(read_trips(spark, data_dir), raw_dir)
    return raw_dir


def export_zone_file(spark: SparkSession, data_dir: str) -> str:
    """Write the zone lookup's lines as a CSV file, and return its path."""
    csv_path = f"{create_scratch_dir(spark)}/zones"
    write_lookup_file(read_input(spark, data_dir, "zone_file_lines"), csv_path)
    return csv_path
