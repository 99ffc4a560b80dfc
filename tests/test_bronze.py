"""Tests for bronze loads and merges under reruns, out-of-order data and interruptions."""

import json
from datetime import datetime

import pytest

from meterline.bronze import incremental, jobs, loads, uploads
from meterline.bronze.revisions import RevisedTrips
from meterline.operators.joins import BROADCAST_SETTING
from meterline.schemas import TRIP_COLUMNS
from meterline.session import settings
from tests.builders import (
    make_input_df,
    make_revision,
    trip,
    make_upload_lines,
    write_inputs,
)
from tests.comparison import (
    assert_matches_definition,
    collect_sorted_rows,
    list_table_files,
)


def test_full_load_overwrites_existing_table(spark, warehouse, odd_dir):
    warehouse.replace(loads.TRIPS, spark.range(5))
    jobs.bronze_trips_load(spark, odd_dir, warehouse)
    stored_df = spark.table(warehouse.full_name(loads.TRIPS))
    assert_matches_definition(stored_df, odd_dir, "bronze_trips_load")


def test_load_zones_handles_bom_and_crlf(warehouse, tmp_path):
    path = tmp_path / "zones.csv"
    path.write_bytes(
        'id,b,z,s\r\n1,Île,"Dock, Upper",N/A\r\n\r\nx,North'.encode("utf-8-sig")
    )
    expected = [(1, "Île", "Dock, Upper", "N/A"), (None, "North", None, None)]
    assert collect_sorted_rows(loads.load_zones(warehouse, str(path))) == expected


def make_landed_trips_df(spark, *days):
    rows = [
        trip(sourceFile=f"day{day}", landedAt=datetime(2016, 7, day)) for day in days
    ]
    return make_input_df(spark, "green_trips", rows)


@pytest.mark.parametrize("broadcast_bytes", ["0", "1000000"])
def test_late_arriving_file_is_loaded_once(spark, warehouse, broadcast_bytes):
    initial_files = list_table_files(
        incremental.load_new_trips(warehouse, make_landed_trips_df(spark, 1, 1, 9))
    )
    with settings(spark, {BROADCAST_SETTING: broadcast_bytes}):
        for _ in range(2):
            loaded_df = incremental.load_new_trips(
                warehouse, make_landed_trips_df(spark, 1, 1, 5, 9, 10)
            )
    expected = [("day1", 1), ("day1", 1), ("day10", 2), ("day5", 2), ("day9", 1)]
    assert collect_sorted_rows(loaded_df.select("source_file", "load_no")) == expected
    assert initial_files < list_table_files(loaded_df)


def test_interrupted_load_is_completed_by_next_load(spark, warehouse):
    def interrupt(_):
        raise InterruptedError

    with pytest.raises(InterruptedError):
        incremental.load_new_deliveries(
            warehouse,
            incremental.LANDED_TRIPS,
            make_landed_trips_df(spark, 1),
            interrupt,
        )
    loaded_df = incremental.load_new_trips(warehouse, make_landed_trips_df(spark, 1, 2))
    assert collect_sorted_rows(loaded_df.select("source_file", "load_no")) == [
        ("day1", 1),
        ("day2", 2),
    ]


def test_malformed_uploads_are_quarantined_unchanged(spark, warehouse):
    # All payloads are synthetic, including the malformed ones.
    payloads = [
        '{"vendorID":"2","tripType":true,"extra":[]}',
        '{"vendorID":2',
        None,
        "[{}]",
    ]
    typed_df = uploads.load_uploads(
        warehouse, make_input_df(spark, "trip_uploads", make_upload_lines(payloads))
    )
    assert collect_sorted_rows(
        typed_df.select("vendorID", "tripType", "failed_fields")
    ) == [(2, None, 2)]
    quarantined_df = warehouse.table(uploads.UNREADABLE_UPLOADS).select(
        "line_id", "payload"
    )
    assert collect_sorted_rows(quarantined_df) == list(enumerate(payloads))[1:]


@pytest.mark.parametrize("batch_size", [1, 3])
def test_schema_evolution_is_independent_of_batch_size(spark, warehouse, batch_size):
    lines = make_upload_lines(
        [
            '{"Note":null,"note":"a","VendorID":4}',
            '{"a.b`${c}":{"x":[1.50,"y"]},"":7}',
            '{"NOTE":0.50,"unused":null}',
        ]
    )
    uploads.init_evolving_table(
        warehouse, make_input_df(spark, "green_trips", [trip()])
    )
    for start in range(0, len(lines), batch_size):
        batch_df = make_input_df(
            spark, "trip_uploads", lines[start : start + batch_size]
        )
        evolved_df = uploads.append_uploads(warehouse, batch_df, load_no=start + 2)

    columns = evolved_df.drop(*TRIP_COLUMNS[1:], "load_no").toArrow().to_pydict()
    assert {name: sorted(filter(None, values)) for name, values in columns.items()} == {
        "vendorID": [2],
        "note": ["0.50", "a"],
        "a.b`${c}": ['{"x":[1.50,"y"]}'],
        "": ["7"],
        "unused": [],
    }


def test_stale_revisions_do_not_overwrite_updates_or_undo_deletes(spark, warehouse):
    trips = [trip(vendorID=1), trip(vendorID=1), trip(vendorID=None), trip(vendorID=3)]
    revised = RevisedTrips(warehouse).start(make_input_df(spark, "green_trips", trips))
    newer = [
        make_revision(5, 9, vendorID=1),
        make_revision(6, 9, deleted=True, vendorID=None),
    ]
    older = [make_revision(4, 9, vendorID=1), make_revision(7, 8, vendorID=None)]
    for batch in (newer, older, newer):
        revised.merge(make_input_df(spark, "trip_revisions", batch))
    assert collect_sorted_rows(revised.read().select("vendorID", "revision_id")) == [
        (1, 5),
        (3, None),
    ]
    assert revised.table.version() == 1


def test_schema_evolution_loads_many_fields_and_preserves_names(
    spark, warehouse, tmp_path
):
    # These uploads are synthetic.
    extra_fields = {f"field{i}": i for i in range(2001)}
    payloads = [
        json.dumps(extra_fields),
        '{"load_no":1,"uploaded_load_no":2}',
        '{"load_no":3}',
    ]
    data_dir = write_inputs(
        tmp_path, green_trips=[trip()], trip_uploads=make_upload_lines(payloads)
    )
    added_columns_df = jobs.bronze_schema_evolution(spark, data_dir, warehouse).filter(
        "is_added"
    )
    non_null_counts = dict(
        collect_sorted_rows(added_columns_df.select("column_name", "non_null_count"))
    )
    assert non_null_counts == dict.fromkeys(extra_fields, 1) | {
        "load_no": 2,
        "uploaded_load_no": 1,
    }
