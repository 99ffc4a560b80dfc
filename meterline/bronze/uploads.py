"""Parse untyped JSON Lines uploads from small taxi operators, and track their schema drift."""

from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    col,
    count,
    count_distinct,
    explode,
    get,
    inline,
    lower,
    struct,
    transform,
    when,
)

from meterline.functions.json_fields import (
    value_as_text,
    field_entries,
    field_values,
    json_type,
    parse_object,
    cast_values,
)
from meterline.operators.staging import checkpoint_to_parquet
from meterline.schemas import TRIP, TRIP_COLUMNS
from meterline.sources.warehouse import Warehouse

UPLOADED_TRIPS = "uploaded_trips"
UNREADABLE_UPLOADS = "unreadable_uploads"
EVOLVING_TRIPS = "evolving_trips"


def _repartition_for_parsing(uploads: DataFrame) -> DataFrame:
    """Repartition if there are fewer files than cores, as parsing costs far more than a shuffle."""
    parallelism = uploads.sparkSession.sparkContext.defaultParallelism
    return (
        uploads.repartition(parallelism, "line_id")
        if len(uploads.inputFiles()) < parallelism
        else uploads
    )


def _parse_valid_lines(uploads: DataFrame) -> DataFrame:
    """Return valid lines with their parsed `fields`. Uses explode, as a filter would parse twice."""
    parsed = array_compact(array(parse_object(col("payload"))))
    return (
        _repartition_for_parsing(uploads)
        .withColumn("fields", explode(parsed))
        .drop("payload")
    )


def _with_trip_columns(lines: DataFrame) -> DataFrame:
    """Add the 23 typed columns and `failed_fields`, the number of values that failed to cast."""
    names_by_type = defaultdict(list)
    for field in TRIP:
        names_by_type[field.dataType].append(field.name)

    # Cast columns of the same type together as an array. With a separate cast per column, codegen
    # produces a method that exceeds the JVM's size limit.
    raw_arrays = {}
    typed_arrays = {}
    column_exprs = {}
    failure_exprs = []
    for data_type, names in names_by_type.items():
        raw_column, typed_column = (
            f"_given_{data_type.typeName()}",
            f"_typed_{data_type.typeName()}",
        )
        raw_arrays[raw_column] = field_values(col("fields"), names)
        typed_arrays[typed_column] = cast_values(raw_column, data_type)
        column_exprs |= {
            name: f"{typed_column}[{index}] AS {name}"
            for index, name in enumerate(names)
        }
        failure_exprs.append(
            f"size(array_compact({raw_column})) - size(array_compact({typed_column}))"
        )
    failed_fields = " + ".join(failure_exprs) + " AS failed_fields"
    converted = lines.withColumns(raw_arrays).withColumns(typed_arrays)
    return converted.selectExpr(
        *lines.columns, *map(column_exprs.get, TRIP_COLUMNS), failed_fields
    )


def split_uploads(uploads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split uploads into typed rows (from JSON objects) and unchanged malformed lines.

    Parsing is expensive, so it runs once and both outputs are derived from a checkpoint.
    """
    lines = _repartition_for_parsing(uploads).withColumn(
        "fields", parse_object(col("payload"))
    )
    converted = checkpoint_to_parquet(
        _with_trip_columns(lines)
        .withColumn("is_object", col("fields").isNotNull())
        .withColumn("payload", when(~col("is_object"), col("payload")))
        .drop("fields")
    )
    typed = converted.filter("is_object").select(
        "line_id", *TRIP_COLUMNS, "failed_fields"
    )
    return typed, converted.filter("NOT is_object").select(*uploads.columns)


def load_uploads(bronze: Warehouse, uploads: DataFrame) -> DataFrame:
    """Overwrite the typed uploads table and the quarantine of lines that are not JSON objects."""
    typed, malformed = split_uploads(uploads)
    bronze.replace(UNREADABLE_UPLOADS, malformed)
    return bronze.replace(UPLOADED_TRIPS, typed)


def profile_json_fields(uploads: DataFrame) -> DataFrame:
    """Return line and upload counts and first/last seen times per field name and JSON type."""
    entries = inline(field_entries(col("fields")))
    return (
        _parse_valid_lines(uploads)
        .select("upload_id", "uploaded_at", entries)
        .groupBy(
            col("name").alias("field_name"), json_type(col("value")).alias("json_type")
        )
        .agg(
            count("*").alias("line_count"),
            count_distinct("upload_id").alias("upload_count"),
            F.min("uploaded_at").alias("first_seen"),
            F.max("uploaded_at").alias("last_seen"),
        )
        .withColumn("is_declared", col("field_name").isin(*TRIP_COLUMNS))
    )


def init_evolving_table(bronze: Warehouse, trips: DataFrame) -> None:
    """Write the 23 declared trip columns as load 1 of the table whose schema evolves with uploads."""
    bronze.append(
        EVOLVING_TRIPS, trips.select(*TRIP_COLUMNS), load_no=1, shows_load_no=False
    )


def append_uploads(bronze: Warehouse, uploads: DataFrame, load_no: int) -> DataFrame:
    """Append typed uploads, adding each undeclared field as a string column with a lowercase name.

    The table has no metadata columns, so no field names are reserved.
    """
    lines = checkpoint_to_parquet(
        _with_trip_columns(_parse_valid_lines(uploads)).select(
            *TRIP_COLUMNS, _undeclared_fields(col("fields")).alias("undeclared")
        )
    )
    undeclared_names = sorted(
        lines.select(explode("undeclared.name")).distinct().collect()
    )
    non_null_fields = F.filter("undeclared", lambda field: field.text.isNotNull())
    with_field_arrays = lines.withColumns(
        {"names": non_null_fields["name"], "texts": non_null_fields.text}
    )
    extra_columns = [
        get("texts", array_position("names", name) - 1).alias(name)
        for (name,) in undeclared_names
    ]
    flattened = with_field_arrays.select(*TRIP_COLUMNS, *extra_columns)
    bronze.append(EVOLVING_TRIPS, flattened, load_no, shows_load_no=False)
    return bronze.table(EVOLVING_TRIPS)


def _undeclared_fields(fields: Column) -> Column:
    declared_names = [name.lower() for name in TRIP_COLUMNS]

    def to_text_entry(field: Column) -> Column:
        return struct(
            lower(field["name"]).alias("name"), value_as_text(field.value).alias("text")
        )

    undeclared = F.filter(
        field_entries(fields), lambda field: ~lower(field["name"]).isin(declared_names)
    )
    return transform(undeclared, to_text_entry)
