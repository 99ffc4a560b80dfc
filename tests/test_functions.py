"""Edge-case tests for column expressions. The malformed strings are synthetic."""

import json
import random
from datetime import UTC, date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import col, format_string, struct, transform, unix_seconds
from pyspark.sql.types import DoubleType, IntegerType, StringType, TimestampType

from meterline.functions import calendar, json_fields, numbers
from meterline.functions.text import csv_fields
from meterline.functions.trips import (
    MEASURES,
    TripLimits,
    rule_violation_flags,
    valid_trips,
    with_measures,
)
from meterline.sources.literals import create_literal_df
from tests.builders import NOON, make_input_df, trip
from tests.comparison import as_arrow, collect_sorted_rows


@pytest.fixture
def evaluate(spark):
    """Return a helper that evaluates a column expression and maps each input to its result."""

    def evaluate_expression(expression, values, value_type="string") -> dict:
        df = create_literal_df(
            spark, [(value,) for value in values], f"value {value_type}"
        )
        results = as_arrow(df.select(expression(col("value")))).column(0).to_pylist()
        return dict(zip(values, results, strict=True))

    return evaluate_expression


def test_is_holiday_handles_early_and_late_floating_holidays(evaluate):
    days = [
        date(year, 1, 1) + timedelta(n)
        for year in (2018, 2020, 2021)
        for n in range(365)
    ]
    flags = evaluate(calendar.is_holiday, days, "date")
    assert {day for day in days if flags[day]} == {
        date(year, month, day)
        for year, memorial_day, thanksgiving in (
            (2018, 28, 22),
            (2020, 25, 26),
            (2021, 31, 25),
        )
        for month, day in (
            (1, 1),
            (5, memorial_day),
            (7, 4),
            (11, thanksgiving),
            (12, 25),
        )
    }


def test_time_period_changes_at_hour_boundaries(evaluate):
    periods = {
        5: "Late Night",
        6: "Morning Rush",
        9: "Morning Rush",
        10: "Midday",
        15: "Midday",
    }
    periods |= {
        16: "Evening Rush",
        19: "Evening Rush",
        20: "Night",
        23: "Night",
        0: "Late Night",
    }
    expected = {
        datetime(2016, 6, 1, hour, 59, 59): name for hour, name in periods.items()
    }
    assert evaluate(calendar.time_period, expected, "timestamp") == expected


def test_time_key_matches_formatted_minute_including_before_epoch(evaluate):
    rng = random.Random(1)
    timestamps = [
        datetime(1900, 1, 1) + timedelta(seconds=rng.uniform(0, 6e9))
        for _ in range(2000)
    ]
    expected = {ts: int(f"{ts:%Y%m%d%H%M}") for ts in timestamps}
    assert evaluate(calendar.time_key, expected, "timestamp") == expected


def test_fiscal_year_start_month_is_configurable(evaluate):
    expected = {
        date(2016, 9, 30): "Q4",
        date(2016, 10, 1): "Q1",
        date(2017, 1, 1): "Q2",
    }
    assert (
        evaluate(lambda day: calendar.fiscal_quarter(day, 10), expected, "date")
        == expected
    )


def test_utc_literal_treats_naive_datetime_as_utc(spark):
    seconds = spark.range(1).select(unix_seconds(calendar.utc_literal(NOON))).first()[0]
    assert seconds == NOON.replace(tzinfo=UTC).timestamp()


def test_integer_from_text_parses_only_plain_integers(evaluate):
    valid = {
        "58": 58,
        " 58 ": 58,
        "0058": 58,
        "+5": 5,
        "-1": -1,
        str(2**63 - 1): 2**63 - 1,
    }
    invalid = dict.fromkeys(["58.0", "N/A", "", " ", "5 8", "\t5", "5\n", "1e2", "٣"])
    invalid |= dict.fromkeys([str(2**63), "5\x7f", "5\t ", "5-8"])
    assert evaluate(numbers.integer_from_text, valid | invalid) == valid | invalid


def test_decimal_from_text_parses_only_plain_decimals(evaluate):
    expected = {"0.30": 0.3, " -.5 ": -0.5, "2.": 2.0} | dict.fromkeys(
        ["0,3", "1e1", "NaN", "1d"]
    )
    assert evaluate(numbers.decimal_from_text, expected) == expected


def test_round_half_up_uses_shortest_decimal_representation(evaluate):
    rng = random.Random(2)
    values = [n / 200 for n in range(-3000, 3000)] + [1.005, 2.675, 1e15 + 0.5, 1e-9]
    values += [rng.uniform(-1, 1) * 10 ** rng.randrange(13) for _ in range(3000)]
    cent = Decimal("0.01")
    expected = {
        x: float(Decimal(repr(x)).quantize(cent, ROUND_HALF_UP)) for x in values
    }
    assert evaluate(numbers.round_half_up, expected, "double") == expected


def test_cents_rounds_half_away_from_zero(evaluate):
    expected = {0.125: 13, -0.125: -13, 0.005: 1, 0.124: 12, 13.3: 1330, None: None}
    assert evaluate(numbers.cents, expected, "double") == expected


def test_csv_fields_handles_mixed_quoting(evaluate):
    expected = {
        "1,a, b ": ["1", "a", " b "],
        '"1","a, b","say ""hi"""': ["1", "a, b", 'say "hi"'],
        ',"",': [None, None, None],
        '"a"b,c"d': ["ab", 'c"d'],
        '1,"never, closed': ["1", "never, closed"],
        ' "a,b"': [' "a', 'b"'],
        'a\\,"b\\"': ["a\\", "b\\"],
    }
    assert evaluate(csv_fields, expected) == expected


JSON_CONVERSIONS = {
    IntegerType(): {
        **{
            "2": 2,
            "-1.9": -1,
            '" 2.7 "': 2,
            "1e2": 100,
            "2147483647.999999999999999": 2**31 - 1,
        },
        **dict.fromkeys(["2147483648", "true", '""', '"1e2"', '"two"', "[1]", "null"]),
    },
    DoubleType(): {
        **{"1.50": 1.5, "-1E-1": -0.1, '"+.5 "': 0.5},
        **dict.fromkeys(["1e999", "false", '"NaN"', '"1d"', '{"v":1}']),
    },
    StringType(): {
        **{
            "0.30": "0.30",
            "1E+2": "1E+2",
            "-0": "-0",
            "true": "true",
            '" a "': " a ",
            '""': "",
        },
        **{'"[1]"': "[1]", '"\\u00e9\\"\\\\"': 'é"\\', "[1]": None, "{}": None},
    },
    TimestampType(): {
        '"2016-02-29T10:00:00.25"': datetime(2016, 2, 29, 10, 0, 0, 250_000),
        **dict.fromkeys(
            ['"2016-02-30 10:00:00"', '"2016-02-29"', '" 2016-02-29 10:00:00"', "1"]
        ),
        **dict.fromkeys(['"2016-02-29 24:00:00"', '"2016-02-29 23:59:60"']),
    },
}


@pytest.mark.parametrize("data_type", JSON_CONVERSIONS, ids=str)
def test_json_values_are_cast_according_to_json_type(evaluate, data_type):
    def cast_value(value):
        fields = json_fields.parse_object(format_string('{"v": %s }', value))
        return json_fields.cast_values(
            json_fields.field_values(fields, ["v"]), data_type
        )[0]

    assert (
        evaluate(cast_value, JSON_CONVERSIONS[data_type]) == JSON_CONVERSIONS[data_type]
    )


def test_long_escaped_json_string_is_not_truncated(evaluate):
    def extract_note(line):
        fields = json_fields.parse_object(line)
        return json_fields.scalar_text(json_fields.field_values(fields, ["note"])[0])

    text = 'said "12}",\n\\ é ' * 20_000
    assert list(evaluate(extract_note, [json.dumps({"note": text})]).values()) == [text]


def test_parsing_mutated_json_matches_strict_parser(evaluate):
    def parse_with_stdlib(line):
        try:
            parsed = json.loads(line, parse_int=str, parse_float=str)
        except ValueError:
            return None
        if isinstance(parsed, dict):
            return [
                {"name": name, "text": as_text(value)} for name, value in parsed.items()
            ]

    def as_text(value):
        return "true" if value is True else value if isinstance(value, str) else None

    def parse_with_spark(line):
        return transform(
            json_fields.field_entries(json_fields.parse_object(line)),
            lambda field: struct(
                field["name"].alias("name"),
                json_fields.scalar_text(field.value).alias("text"),
            ),
        )

    valid_json = (
        '{"one":-1.50e2,"two":"x\\"3,","six":[0,{"d":true}], "ten":null,"all":10}'
    )
    lines = {
        valid_json[:position] + inserted_char + valid_json[position + num_deleted :]
        for position in range(len(valid_json) + 1)
        for inserted_char in ["", *"\"\\,:{}[]0-.e '\n"]
        for num_deleted in (0, 1, 2)
    }
    expected = {line: parse_with_stdlib(line) for line in lines}
    assert evaluate(parse_with_spark, expected) == expected


@pytest.mark.parametrize(
    ("row", "broken"),
    [
        (trip(seconds=1, tripDistance=99.99, totalAmount=999.99), []),
        (trip(seconds=28799.9), []),
        (trip(NOON + timedelta(seconds=0.9), 0.2), []),
        (trip(seconds=0.9), ["duration"]),
        (trip(seconds=28800, tripDistance=100.0), ["duration", "distance"]),
        (trip(seconds=None, totalAmount=1000.0), ["time", "amount"]),
        (trip(tripDistance=None, totalAmount=0.0), ["distance", "amount"]),
    ],
)
def test_trip_validation_limits_are_exclusive(spark, row, broken):
    trips_df = make_input_df(spark, "green_trips", [row])
    rules = rule_violation_flags()
    assert list(trips_df.select(*rules.values()).first()) == [
        rule in broken for rule in rules
    ]
    assert valid_trips(trips_df).count() == (0 if broken else 1)


def test_trip_validation_limits_are_configurable(spark):
    trips_df = make_input_df(
        spark, "green_trips", [trip(tripDistance=150.0), trip(seconds=3600)]
    )
    valid_df = valid_trips(trips_df, TripLimits(minutes=60, miles=200))
    assert collect_sorted_rows(valid_df.select("trip_distance")) == [(150.0,)]


@pytest.mark.parametrize(
    ("row", "measures"),
    [
        (trip(), (10.0, 12.0, 6.65, 20.0)),
        (trip(seconds=1, fareAmount=None), (0.02, 6000.0, 6.65, 0.0)),
        (trip(fareAmount=-1.0, tipAmount=None), (10.0, 12.0, 6.65, 0.0)),
        (trip(tipAmount=None, totalAmount=2.01), (10.0, 12.0, 1.01, None)),
    ],
)
def test_measures_use_rounded_minutes_and_handle_null_or_negative_fares(
    spark, row, measures
):
    measures_df = with_measures(valid_trips(make_input_df(spark, "green_trips", [row])))
    assert collect_sorted_rows(measures_df.select(*MEASURES)) == [measures]
