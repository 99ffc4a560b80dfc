"""Compaction of the small files that repeated loads leave in a partitioned table.

Only small files are read, and only in partitions that have more than one. Whole files are
bin-packed to roughly the target size, and each bin becomes one file. Other files are untouched.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_distinct,
    dense_rank,
    floor,
    spark_partition_id,
    xxhash64,
)

from meterline.functions.numbers import sum_or_zero
from meterline.operators.joins import broadcast_if_small
from meterline.operators.staging import checkpointed
from meterline.schemas import FOLDER_COLUMNS
from meterline.session import get_rows_per_task
from meterline.sources import folders
from meterline.sources.table_files import (
    file_id,
    filter_by_file_ids,
    get_relative_file_path,
)
from meterline.sources.warehouse import Warehouse

MONTHLY_TRIPS = "monthly_trips"
TARGET_BYTES = 128 * 2**20


def write_by_source_file(bronze: Warehouse, trips: DataFrame) -> DataFrame:
    """Write trips partitioned by year and month, simulating per-file loads: no file mixes sources."""
    # Each source file gets dedicated tasks, scaled by row count. The window has one row per file.
    tasks_per_file = ceil(
        count("*") / get_rows_per_task(trips.sparkSession, trips.count())
    )
    last_task = F.sum(tasks_per_file).over(Window.orderBy("sourceFile"))
    task_ranges = trips.groupBy("sourceFile").agg(
        tasks_per_file.alias("tasks"), last_task.alias("last_task")
    )
    task_ranges = broadcast_if_small(task_ranges)
    task_id = (col("last_task") - spark_partition_id() % col("tasks")).cast("int")
    (num_tasks,) = task_ranges.agg(F.max("last_task")).first()
    with_task_ids = trips.join(task_ranges, "sourceFile").withColumn("task", task_id)
    repartitioned = with_task_ids.repartitionById(num_tasks or 1, "task")
    return bronze.replace(
        MONTHLY_TRIPS, repartitioned.select(*trips.columns), FOLDER_COLUMNS
    )


def compact_table(
    warehouse: Warehouse, table_name: str, target_bytes: int = TARGET_BYTES
) -> DataFrame:
    """Compact and return a table, leaving each partition at most one file under 1/4 of the target.

    New files replace old ones only if they contain the same rows and none exceeds twice the target.
    Compacted files can be smaller than their inputs, so this repeats until no candidates remain.
    """
    warehouse.finish_swap(table_name)
    layout = folders.discover_partition_columns(
        warehouse.spark, warehouse.current_folder(table_name)
    )
    while True:
        table = warehouse.table(table_name)
        compaction_plan = checkpointed(
            _bin_pack_small_files(_files(table, layout), layout, target_bytes)
        )
        small_files = compaction_plan.collect()
        if not small_files:
            return table
        old_rows = filter_by_file_ids(table, [file.file_id for file in small_files])
        bins = broadcast_if_small(compaction_plan.select("file_id", "bin"))
        binned = old_rows.select("*", file_id(table)).join(bins, "file_id")
        warehouse.swap_files(
            table_name,
            binned.repartitionById(max(file.bin for file in small_files), "bin"),
            [
                get_relative_file_path(file.file_path, len(layout))
                for file in small_files
            ],
            layout,
            check=partial(
                _validate_compacted_files,
                warehouse.spark,
                old_rows,
                layout,
                2 * target_bytes,
            ),
        )


def get_partition_sizes(table: DataFrame, suffix: str) -> DataFrame:
    """Return each monthly partition's file count (`files_<suffix>`) and size (`bytes_<suffix>`)."""
    size_aggregates = count("*").alias(f"files_{suffix}"), F.sum("file_size").alias(
        f"bytes_{suffix}"
    )
    return checkpointed(
        _files(table, FOLDER_COLUMNS).groupBy(*FOLDER_COLUMNS).agg(*size_aggregates)
    )


def build_compaction_report(sizes_before: DataFrame, compacted: DataFrame) -> DataFrame:
    """Report each monthly partition's totals, with file count and size before and after compaction."""
    partition_columns = list(FOLDER_COLUMNS)
    totals = compacted.groupBy(partition_columns).agg(
        count("*").alias("row_count"),
        count_distinct("sourceFile").alias("source_files"),
        sum_or_zero("totalAmount").alias("total_amount"),
    )
    return (
        totals.join(sizes_before, partition_columns)
        .join(get_partition_sizes(compacted, "after"), partition_columns)
        .select(
            *totals.columns,
            "files_before",
            "files_after",
            "bytes_before",
            "bytes_after",
        )
    )


def _files(table: DataFrame, layout: Sequence[str]) -> DataFrame:
    metadata_columns = ("_metadata.file_path", "_metadata.file_size")
    return table.select(*layout, file_id(table), *metadata_columns).distinct()


def _bin_pack_small_files(
    files: DataFrame, layout: Sequence[str], target_bytes: int
) -> DataFrame:
    """Assign a `bin` to small files in partitions with several. The windows have one row per file."""
    partition_window = Window.partitionBy(*layout)
    preceding_bytes = F.sum("file_size").over(
        partition_window.orderBy("file_path")
    ) - col("file_size")
    return (
        files.filter(col("file_size") < target_bytes / 4)
        .withColumn("in_folder", count("*").over(partition_window))
        .withColumn("bin", floor(preceding_bytes / target_bytes))
        .filter("in_folder > 1")
        .withColumn("bin", dense_rank().over(Window.orderBy(*layout, "bin")))
        .select("file_id", "file_path", "bin")
    )


def _validate_compacted_files(
    spark: SparkSession,
    old_rows: DataFrame,
    layout: Sequence[str],
    most_bytes: int,
    folder: str,
) -> None:
    def collect_checksums(df: DataFrame) -> set:
        checksum = F.sum(xxhash64(*old_rows.columns).cast("decimal(38, 0)"))
        return set(df.groupBy(*layout).agg(count("*"), checksum).collect())

    new_rows = (
        spark.read.schema(old_rows.schema)
        .option("basePath", folder)
        .parquet(f"{folder}/*")
    )
    if collect_checksums(new_rows) != collect_checksums(old_rows):
        raise ValueError(
            f"the files in {folder} differ from those that they are to replace"
        )
    if not new_rows.filter(col("_metadata.file_size") > most_bytes).isEmpty():
        raise ValueError(f"a file in {folder} is larger than {most_bytes} bytes")
