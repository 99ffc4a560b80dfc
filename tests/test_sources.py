"""Test the warehouse, keyed tables, raw file ingestion and checkpoint storage."""

from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import assert_true, col, lit

from meterline.operators.staging import checkpoint_to_parquet
from meterline.schemas import TRIP_COLUMNS
from meterline.sources import folders
from meterline.sources.keyed_table import KeyedTable
from meterline.sources.literals import create_literal_df
from meterline.sources.raw_files import read_trip_files
from meterline.sources.warehouse import Warehouse
from tests.builders import NOON, make_arrow_table, trip
from tests.comparison import collect_sorted_rows, list_table_files


def make_failing_df(spark):
    return spark.range(100).filter(assert_true(col("id") < 99, "stopped").isNull())


def test_replace_overwrites_rows_schema_and_partitioning(spark, warehouse):
    daily_df = create_literal_df(spark, [("a", 1), ("b", 2)], "label string, day int")
    warehouse.replace("things", spark.range(3))
    assert collect_sorted_rows(warehouse.replace("things", spark.range(1))) == [(0,)]
    assert collect_sorted_rows(
        warehouse.replace("things", daily_df, partition_by=["day"])
    ) == collect_sorted_rows(daily_df)
    assert collect_sorted_rows(
        warehouse.replace("things", daily_df.filter("day = 2"))
    ) == [("b", 2)]


def test_failed_write_preserves_existing_table(spark, warehouse):
    for name, write in (("replaced", warehouse.replace), ("grown", warehouse.append)):
        write(name, spark.range(3))
        with pytest.raises(Exception, match="stopped"):
            write(name, make_failing_df(spark))
        assert warehouse.table(name).count() == 3
    warehouse.append("grown", spark.range(2))
    assert warehouse.table("grown").count() == 5


def test_partition_is_replaced_only_after_successful_write(spark, warehouse):
    warehouse.replace(
        "things", spark.range(2).withColumn("day", col("id")), partition_by=["day"]
    )
    with pytest.raises(Exception, match="stopped"):
        warehouse.replace_partition("things", make_failing_df(spark), "day", "1")
    assert collect_sorted_rows(warehouse.table("things")) == [(0, 0), (1, 1)]
    for day in ("1", "2"):
        warehouse.replace_partition("things", spark.range(7, 8), "day", day)
    assert collect_sorted_rows(warehouse.table("things")) == [(0, 0), (7, 1), (7, 2)]


def test_append_evolves_schema_and_is_idempotent_per_load(spark, warehouse):
    warehouse.append("things", spark.range(1), load_no=1)
    original_files = list_table_files(warehouse.table("things"))
    new_column_df = create_literal_df(spark, [("x",)], "`odd.name, é` string")
    for _ in range(2):
        warehouse.append("things", new_column_df, load_no=2)
    assert collect_sorted_rows(warehouse.table("things")) == [
        (0, None, 1),
        (None, "x", 2),
    ]
    assert original_files < list_table_files(warehouse.table("things"))


def test_warehouse_rejects_invalid_operations(spark, warehouse):
    warehouse.replace("replaced", spark.range(1))
    warehouse.append("grown", spark.range(1), load_no=5)
    with pytest.raises(ValueError, match="takes no appends"):
        warehouse.append("replaced", spark.range(1))
    with pytest.raises(ValueError, match="cannot be replaced"):
        warehouse.replace("grown", spark.range(1))
    with pytest.raises(ValueError, match="loads after"):
        warehouse.append("grown", spark.range(1), load_no=4)
    with pytest.raises(TypeError, match="change the type"):
        warehouse.append("grown", create_literal_df(spark, [(0.5,)], "id double"))
    with pytest.raises(ValueError, match="not a lower-case"):
        warehouse.table("../elsewhere")
    with pytest.raises(LookupError, match="not been published"):
        warehouse.table("absent")


def test_replace_does_not_drop_managed_table_with_same_name(spark, warehouse):
    spark.range(4).write.saveAsTable(warehouse.full_name("theirs"))
    with pytest.raises(ValueError, match="does not belong"):
        warehouse.replace("theirs", spark.range(1))
    assert spark.table(warehouse.full_name("theirs")).count() == 4


@pytest.mark.parametrize("fold_every", [50, 2])
def test_keyed_table_retains_version_history(spark, warehouse, fold_every):
    table = KeyedTable(warehouse, "totals", ["key"], fold_every)
    table.create(
        create_literal_df(spark, [(1, 10), (1, 11), (None, 5)], "key int, amount int")
    )
    batches = [
        [(1, 12, False)],
        [(None, None, True), (2, 20, False)],
        [(None, 6, False)],
    ]
    for version, rows in enumerate(batches, start=1):
        changes_df = create_literal_df(
            spark, rows, "key int, amount int, is_deleted boolean"
        )
        table.upsert(changes_df, version)
        table.upsert(changes_df, version)

    latest_rows = [(1, 12), (2, 20), (None, 6)]
    history = [
        [(1, 10), (1, 11), (None, 5)],
        [(1, 12), (None, 5)],
        [(1, 12), (2, 20)],
        latest_rows,
    ]
    assert [collect_sorted_rows(table.read(version)) for version in range(4)] == history
    assert (
        collect_sorted_rows(spark.table(warehouse.full_name("totals"))) == latest_rows
    )
    with pytest.raises(LookupError):
        table.read(4)


def test_catalog_is_restored_from_table_directories(spark, tmp_path):
    root = str(tmp_path / "it's a folder")
    original_warehouse = Warehouse(spark, root, "first_session")
    original_warehouse.replace("replaced", spark.range(2))
    original_warehouse.append("grown", spark.range(1))
    keyed_table = KeyedTable(original_warehouse, "board", ["id"])
    for version in (1, 2):
        keyed_table.upsert(spark.range(1).withColumn("seen", lit(version)), version)

    restored_warehouse = Warehouse(spark, root, "second_session")
    KeyedTable.restore_views(restored_warehouse)
    assert restored_warehouse.table_names() == [
        "board",
        "board_changes",
        "grown",
        "replaced",
    ]
    assert collect_sorted_rows(spark.table("second_session.replaced")) == [(0,), (1,)]
    assert collect_sorted_rows(spark.table("second_session.grown")) == [(0, 1)]
    assert collect_sorted_rows(spark.table("second_session.board")) == [(0, 2)]


def test_reads_only_parquet_files_directly_under_month_partitions(spark, tmp_path):
    relative_paths = [
        "puYear=2016/puMonth=6/a.parquet",
        "puYear=2017/puMonth=1/b c.snappy.parquet",
        "puYear=2016/puMonth=6/a.parquet.bak",
        "puYear=2016/puMonth=6/deeper.parquet/a.parquet",
        "puYear=2016/puMonth=6/green/puYear=2016/puMonth=6/a.parquet",
        "puYear=2016/a.parquet",
        "old/puMonth=6/a.parquet",
    ]
    for index, relative_path in enumerate(relative_paths):
        path = tmp_path / "raw files" / "green" / relative_path
        path.parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(make_arrow_table("green_trips", [trip(vendorID=index)]), path)
    trips_df = read_trip_files(spark, str(tmp_path / "raw files"))
    assert tuple(trips_df.columns) == TRIP_COLUMNS
    assert collect_sorted_rows(trips_df.select("vendorID")) == [(0,), (1,)]


def test_reads_raw_files_with_legacy_int96_timestamps(spark, tmp_path):
    partition_dir = tmp_path / "green/puYear=2016/puMonth=6"
    pickup = NOON.replace(microsecond=7)
    partition_dir.mkdir(parents=True)
    arrow_table = make_arrow_table("green_trips", [trip(pickup)])
    pq.write_table(
        arrow_table, partition_dir / "old.parquet", use_deprecated_int96_timestamps=True
    )
    pq.write_table(arrow_table, partition_dir / "new.parquet")
    trips_df = read_trip_files(spark, str(tmp_path))
    assert collect_sorted_rows(trips_df.select("lpepPickupDatetime")) == [
        (pickup,),
        (pickup,),
    ]


def test_checkpoints_are_written_to_shared_dir(spark):
    shared_uri = Path(spark.conf.get(folders.CHECKPOINT_DIR_CONF)).as_uri()
    assert all(
        uri.startswith(shared_uri)
        for uri in checkpoint_to_parquet(spark.range(3)).inputFiles()
    )


def test_cluster_requires_configured_checkpoint_dir():
    session = Mock(**{"conf.get.return_value": None})
    session.sparkContext = Mock(
        master="yarn", **{"getCheckpointDir.return_value": None}
    )
    with pytest.raises(RuntimeError, match=folders.CHECKPOINT_DIR_CONF):
        folders.get_shared_dir(session)
