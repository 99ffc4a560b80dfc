"""Builders for small input tables. All rows are synthetic, including the malformed strings."""

import json
import os
import random
from collections.abc import Iterable
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from meterline.functions.trips import valid_trips
from meterline.schemas import TRIP_COLUMNS
from meterline.sources.inputs import INPUT_SCHEMAS

NOON = datetime(2016, 6, 1, 12)


def trip(
    pickup: datetime | None = NOON, seconds: float | None = 600, **changes
) -> dict:
    """Build a valid raw trip record, applying any column overrides in `changes`."""
    has_dropoff = pickup is not None and seconds is not None
    defaults = {
        "vendorID": 2,
        "lpepPickupDatetime": pickup,
        "lpepDropoffDatetime": (
            pickup + timedelta(seconds=seconds) if has_dropoff else None
        ),
        "passengerCount": 1,
        "tripDistance": 2.0,
        "puLocationId": "1",
        "doLocationId": "2",
        "rateCodeID": 1,
        "storeAndFwdFlag": "N",
        "paymentType": 1,
        "fareAmount": 10.0,
        "extra": 0.5,
        "mtaTax": 0.5,
        "improvementSurcharge": "0.3",
        "tipAmount": 2.0,
        "tollsAmount": 0.0,
        "totalAmount": 13.3,
        "tripType": 1,
        "puYear": 2016,
        "puMonth": 6,
        "sourceFile": "june.parquet",
        "landedAt": datetime(2016, 6, 6, 2),
    }
    return dict.fromkeys(TRIP_COLUMNS) | defaults | changes


def zone(
    location_id: int | None, borough: str | None = "North", name: str | None = "Park"
) -> dict:
    return {
        "LocationID": location_id,
        "Borough": borough,
        "Zone": name,
        "service_zone": "Hail",
    }


def make_revision(
    revision_id: int, issued_hour: int, day: int = 4, deleted: bool = False, **changes
) -> dict:
    return trip(**changes) | {
        "revision_id": revision_id,
        "batch_date": date(2017, 4, day),
        "issued_at": datetime(2017, 4, 3, issued_hour),
        "is_deleted": deleted,
    }


def message(message_id: int, received_at: datetime, **changes) -> dict:
    return trip(**changes) | {"message_id": message_id, "received_at": received_at}


def make_upload_lines(payloads: list[str | None]) -> list[dict]:
    return [
        dict(
            line_id=n,
            upload_id=n // 7,
            uploaded_at=NOON + timedelta(n // 7),
            payload=text,
        )
        for n, text in enumerate(payloads)
    ]


def make_file_lines(texts: list[str]) -> list[dict]:
    return [{"line_no": 10 + 3 * n, "line_text": text} for n, text in enumerate(texts)][
        ::-1
    ]


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with an input table's schema and timezone-naive timestamps."""
    fields = [
        (
            field.name,
            pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type,
        )
        for field in to_arrow_schema(INPUT_SCHEMAS[table_name])
    ]
    return pa.Table.from_pylist(rows, pa.schema(fields))


def make_input_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), INPUT_SCHEMAS[table_name]
    )


def make_valid_trips_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return valid_trips(make_input_df(spark, "green_trips", list(rows)))


def add_input_file(data_dir: Path | str, table_name: str, rows: list[dict]) -> None:
    """Add a file to an input table's directory, with a strictly later mtime than earlier files."""
    table_dir = Path(data_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    staging_path = table_dir / "_arriving"
    pq.write_table(make_arrow_table(table_name, rows), staging_path)
    os.utime(staging_path, (staging_path.stat().st_mtime + file_index,) * 2)
    staging_path.rename(table_dir / f"{file_index:04}.parquet")


def corrupt_file(path: Path | str) -> None:
    """Zero out a file, preserving its size and mtime so only a read detects the corruption."""
    original_stat = os.stat(path)
    Path(path).write_bytes(bytes(original_stat.st_size))
    os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def write_inputs(data_dir: Path, files: int = 1, **tables: list[dict]) -> str:
    """Write all input tables to `data_dir` and return its path. Omitted tables are empty."""
    for table_name in INPUT_SCHEMAS:
        for part in range(files):
            add_input_file(
                data_dir, table_name, tables.get(table_name, [])[part::files]
            )
    return str(data_dir)


_UNPARSEABLE_LOCATIONS = ["3.0", "N/A", "", "9" * 25, "\t2", "2\n", "zöne"]
_EDGE_CASE_LOCATIONS = [None, " 2", "0003", "+5", "-1", "999", *_UNPARSEABLE_LOCATIONS]
_EDGE_CASE_VALUES = {
    "vendorID": [None, 0, 6],
    "passengerCount": [None, 0, 9],
    "tripDistance": [None, 0.0, -1.3, 100.0, 99.99, 0.01, 18422.6],
    "puLocationId": _EDGE_CASE_LOCATIONS,
    "doLocationId": _EDGE_CASE_LOCATIONS,
    "pickupLongitude": [None, 0.0, 40.7],
    "pickupLatitude": [None, 0.0, -73.9],
    "rateCodeID": [None, 99, 2, 3],
    "storeAndFwdFlag": [None, "y", " ", "", "N ", "é", "😀", "ERR " + "x" * 2500],
    "paymentType": [None, 0, 9],
    "fareAmount": [None, 0.0, -52.0, 52.0, 800.0],
    "improvementSurcharge": [None, "0.30", "0,3", "", " 0.3", "-0.3", "1e1", "NaN"],
    "tipAmount": [None, 0.0, 1.005, -0.0001],
    "ehailFee": [1.75],
    "totalAmount": [None, 0.0, -13.3, 1000.0, 999.99, 0.125],
    "tripType": [None, 3],
}
_EDGE_CASE_SECONDS = [None, 0, -300, 0.4, 1, 28799, 28800, 86399]
_EDGE_CASE_PICKUPS = [
    None,
    datetime(1969, 12, 31, 23, 55, 0, 500_000),
    datetime(2008, 12, 31, 23, 55),
    datetime(9999, 12, 31),
    datetime(2041, 8, 11, 18),
    datetime(2021, 1, 3, 5, 59, 59, 999_999),
    datetime(2016, 5, 30, 23, 50),
    datetime(2016, 11, 24, 9, 59),
    datetime(2016, 12, 25),
]
_EDGE_CASE_PAYLOADS = [
    *(
        None,
        "",
        "null",
        "[]",
        "17",
        '"text"',
        "upload interrupted",
        '{"vendorID":2,"fareAm',
    ),
    *(
        '{"vendorID":1} and more',
        '{"vendorID":1}{"vendorID":2}',
        "{'vendorID':1}",
        " {} ",
    ),
    '{"vendorID":true,"tripType":"two","fareAmount":"","tipAmount":[1],"totalAmount":{"value":1}}',
    '{"vendorID":2147483648,"passengerCount":-1.9,"tripType":" 2.7 ","extra":1e-1,"mtaTax":"1e-1"}',
    '{"puLocationId":7,"doLocationId":"","storeAndFwdFlag":false,"improvementSurcharge":0.3}',
    '{"lpepPickupDatetime":"2016-02-30 10:00:00","lpepDropoffDatetime":"2016-02-29T10:00:00.25"}',
    '{"lpepPickupDatetime":1456740000,"lpepDropoffDatetime":"2016-02-29 24:00:00"}',
    '{"VendorID":4,"Note":null,"note":"said \\"12, then 3}\\""}',
    '{"odd name.é":{"a":[1.5,"x"]},"x`y":null}',
    '{"tags":["app"],"puLocationId":"[1]","storeAndFwdFlag":"true","doLocationId":"a:"}',
]
_EDGE_CASE_ZONE_LINES = [
    '"LocationID","Borough","Zone","service_zone"',
    '1,"North","Park","Hail"',
    "",
    "   ",
    '2,South,"Dock, Upper",Hail,surplus,fields',
    ' 3 ,,"",',
    '"0040","Isle","The ""Pier"""s end,Hail',
    '41,Isle,"never closed, it seems',
    "42",
    "TBD,Isle,Green,Hail",
    ",Isle,Green,Hail",
    '7.0,Isle,a"b,Hail',
    "41, Île ,N/A,Hail",
    '"LocationID","Borough","Zone","service_zone"',
]


def _make_edge_case_trip(rng: random.Random, start: datetime, span: timedelta) -> dict:
    def maybe_replace(default, edge_cases: list):
        return rng.choice(edge_cases) if rng.random() < 0.07 else default

    pickup = start + timedelta(minutes=5 * rng.randrange(span // timedelta(minutes=5)))
    landed_at = datetime.combine(pickup.date(), datetime.min.time()) + timedelta(
        7 - pickup.weekday()
    )
    landed_at += timedelta(weeks=maybe_replace(0, [1, 8]))
    miles = round(rng.uniform(0.3, 5), 2)
    seconds = rng.randrange(2, 30) * 60
    fare = round(2.5 + 2 * miles + seconds / 200 + rng.random(), 1)
    row = trip(
        maybe_replace(
            pickup + timedelta(microseconds=rng.choice([0, 0, 1, 7_600_000])),
            _EDGE_CASE_PICKUPS,
        ),
        maybe_replace(seconds, _EDGE_CASE_SECONDS),
        vendorID=rng.choice([1, 2, 2]),
        paymentType=rng.choice([1, 2]),
        puLocationId=rng.choice("1111235"),
        doLocationId=rng.choice("12358"),
        pickupLongitude=-73.9 + round(rng.gauss(0, 0.006), 4),
        pickupLatitude=40.7 + round(rng.gauss(0, 0.006), 4),
        tripDistance=miles,
        fareAmount=fare,
        totalAmount=round(fare + 3.3, 2),
        puYear=pickup.year,
        puMonth=pickup.month,
        sourceFile=f"{pickup:%Y%m}_{landed_at:%m}.parquet",
        landedAt=landed_at,
    )
    return row | {
        name: maybe_replace(row[name], edge_cases)
        for name, edge_cases in _EDGE_CASE_VALUES.items()
    }


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Build all input tables with nulls, ties, invalid timestamps and malformed text.

    The data is skewed: duplicates of a single trip make up a third of all trips.
    """
    rng = random.Random(seed)
    trips = [
        _make_edge_case_trip(rng, datetime(2016, 2, 20), timedelta(400))
        for _ in range(900)
    ]
    trips += [row | {"sourceFile": "resent.parquet"} for row in trips[:30]]
    trips += [row | {"tipAmount": 7.0} for row in trips[20:40]]
    charged_trips = [row for row in trips[10:50] if row["totalAmount"]]
    trips += [row | {"totalAmount": -row["totalAmount"]} for row in charged_trips * 2]
    trips += [trip() | dict.fromkeys(TRIP_COLUMNS)] * 3 + [trip()] * 500
    rng.shuffle(trips)

    revision_targets = rng.sample(trips, 60) + [trip() | dict.fromkeys(TRIP_COLUMNS)]
    revision_targets += [
        _make_edge_case_trip(rng, datetime(2017, 3, 1), timedelta(40))
        for _ in range(20)
    ]
    revisions = [
        make_revision(
            revision_id, rng.randrange(3), rng.randrange(4, 8), rng.random() < 0.3
        )
        | rng.choice(revision_targets)
        | {
            "totalAmount": rng.choice([None, 9.5, 21.0, 1000.0]),
            "congestionSurcharge": 2.25,
        }
        for revision_id in rng.sample(range(1000), 200)
    ]
    revisions += revisions[:15]

    messages = []
    for message_id in rng.sample(range(10_000), 400):
        row = _make_edge_case_trip(rng, datetime(2017, 4, 1), timedelta(days=1))
        dropoff = row["lpepDropoffDatetime"]
        sent_at = (
            dropoff if dropoff and dropoff.year == 2017 else datetime(2017, 4, 1, 15)
        )
        delay = timedelta(minutes=rng.choice([0, 0, 0, 5, 60, 65, 150, 2000]))
        messages.append(
            row | {"message_id": message_id, "received_at": sent_at + delay}
        )
    messages += messages[:25]
    rng.shuffle(messages)

    uploaded_trips = [{name: row[name] for name in TRIP_COLUMNS} for row in trips[:60]]
    payloads = [json.dumps(fields, default=str) for fields in uploaded_trips]
    zones = [
        zone(8, "South"),
        zone(1),
        zone(2),
        zone(3, None, None),
        zone(5, " Île"),
        zone(30),
    ]
    grants = [
        ("analyst_001", 1),
        ("analyst_001", 1),
        ("analyst_001", 999),
        ("analyst_001", None),
    ]
    grants += [
        ("Analyst_001", 2),
        ("analyst_001 ", 3),
        (None, 5),
        ("nobody", None),
        ("7", 77),
    ]
    return {
        "green_trips": trips,
        "trip_revisions": revisions,
        "trip_feed": messages,
        "trip_uploads": make_upload_lines(payloads + _EDGE_CASE_PAYLOADS),
        "taxi_zones": zones,
        "zone_file_lines": make_file_lines(_EDGE_CASE_ZONE_LINES),
        "zone_grants": [
            {"principal": name, "location_id": location_id}
            for name, location_id in grants
        ],
    }
