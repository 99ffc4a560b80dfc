"""Extract a JSON object's top-level fields, preserving each value's JSON type and original text.

Spark's JSON reader returns 1.50 and "1.5" as the same string. To distinguish them, a regex marks
each token with a space before parsing: the string "abc" becomes " abc", and the number 1.50
becomes "1.50 ". After a single parse in the JVM, a value's first character identifies its type.
Casts ignore surrounding spaces, so marked values can be cast directly.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    map_contains_key,
    map_keys,
    octet_length,
    regexp_replace,
    struct,
    substr,
    transform,
    trim,
    when,
)
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    StringType,
    TimestampType,
)

from meterline.functions.numbers import is_plain_decimal

_STRING_BODY_PATTERN = r'[^"\\]*+(?:\\.[^"\\]*+)*+'
_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_TOKEN_PATTERN = (
    rf'(?s)"({_STRING_BODY_PATTERN})"?|(?<![0-9])({_NUMBER_PATTERN})(?=\s*+[,}}\]])'
)
_MARKED_TOKEN_PATTERN = rf'(?s)(") ({_STRING_BODY_PATTERN}")|"({_NUMBER_PATTERN}) "'
_TIMESTAMP_PATTERN = (
    r"\A [0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?\z"
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_TYPE_BY_FIRST_CHAR = {
    " ": "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
}

# Any decimal with up to this many digits keeps its integer part when cast to a double.
_SAFE_DIGITS = 15


def parse_object(line: Column) -> Column:
    """Parse a line into a map of marked keys and values; null unless exactly one JSON object."""
    # The reader ignores trailing content after the first value. Wrapping the line in an array
    # with a sentinel element makes trailing content fail the parse instead.
    wrapped = concat(
        lit("["), regexp_replace(line, _TOKEN_PATTERN, '"$2 $1"'), lit(',{"end":0}]')
    )
    parsed = from_json(wrapped, "array<map<string,string>>", _STRICT_JSON_OPTIONS)

    def unwrap_if_valid(objects: Column) -> Column:
        return when(map_contains_key(get(objects, 1), "end"), get(objects, 0))

    # Bind the parsed result to a lambda argument so repeated references evaluate it only once.
    return transform(array(parsed), unwrap_if_valid)[0]


def field_entries(fields: Column) -> Column:
    """Convert a parsed object to an array of (name, marked value) structs, deduplicated by name."""
    return transform(
        array_distinct(map_keys(fields)),
        lambda key: struct(
            substr(key, lit(2)).alias("name"), fields[key].alias("value")
        ),
    )


def field_values(fields: Column, names: Sequence[str]) -> Column:
    """Look up marked values by exact field name. Missing fields and JSON nulls return null."""
    return transform(lit([f" {name}" for name in names]), lambda key: fields[key])


def json_type(value: Column) -> Column:
    """Return a marked value's type: 'string', 'number', 'boolean', 'null', 'object' or 'array'."""
    type_expr = when(value.isNull(), "null")
    for first_char, type_name in _TYPE_BY_FIRST_CHAR.items():
        type_expr = type_expr.when(value.startswith(first_char), type_name)
    return type_expr.otherwise("number")


def scalar_text(value: Column) -> Column:
    """Return a string's content or a number's or boolean's original text; otherwise null."""
    is_unquoted = value.endswith(" ") | value.isin("true", "false")
    return when(value.startswith(" "), substr(value, lit(2))).when(
        is_unquoted, trim(value)
    )


def value_as_text(value: Column) -> Column:
    """Like `scalar_text`, but return objects and arrays as JSON strings."""
    return coalesce(
        scalar_text(value), regexp_replace(value, _MARKED_TOKEN_PATTERN, "$1$2$3")
    )


def cast_values(values: Column | str, data_type: DataType) -> Column:
    """Cast each marked value in an array to `data_type`. Values that fail the cast become null."""
    match data_type:
        case StringType():
            return transform(values, scalar_text)
        case TimestampType():
            return transform(values, _as_timestamp)
        case DoubleType():
            return transform(transform(values, _as_double), _finite_or_null)
        case IntegerType():
            return transform(values, _as_integer)
    raise TypeError(f"JSON values cannot be converted to {data_type.simpleString()}")


def _is_number(value: Column) -> Column:
    return when(value.startswith(" "), is_plain_decimal(value)).otherwise(
        value.endswith(" ")
    )


def _as_timestamp(value: Column) -> Column:
    return when(value.rlike(_TIMESTAMP_PATTERN), value.try_cast("timestamp"))


def _as_double(value: Column) -> Column:
    return when(_is_number(value), value.try_cast("double"))


def _finite_or_null(number: Column) -> Column:
    return when(F.abs(number) < float("inf"), number)


def _as_integer(value: Column) -> Column:
    # Truncate to one decimal place first, since a long run of nines would round up as a double.
    truncated = regexp_replace(value, r"(\.[0-9])[0-9]+ *\z", "$1")
    numeric_text = when(octet_length(value) > _SAFE_DIGITS, truncated).otherwise(value)
    return when(_is_number(value), numeric_text.try_cast("double").try_cast("int"))
