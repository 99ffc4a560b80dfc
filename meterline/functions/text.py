"""Column name quoting and CSV parsing."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    nullif,
    regexp_extract_all,
    replace,
    zip_with,
)

# Matches a comma and one field: an optional quoted section, then any text up to the next comma.
# An unterminated quote extends to the end of the line.
_CSV_FIELD_PATTERN = r',(?:"((?:[^"]++|"")*+)"?)?([^,]*)'


def quoted_column(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def csv_fields(line: Column) -> Column:
    """Split a CSV line into an array of fields. Empty fields become null.

    Unlike Spark's CSV reader, this keeps text that follows a closing quote while still stripping
    the quotes.
    """
    line = concat(lit(","), line)
    return zip_with(
        regexp_extract_all(line, lit(_CSV_FIELD_PATTERN), 1),
        regexp_extract_all(line, lit(_CSV_FIELD_PATTERN), 2),
        lambda quoted, unquoted: nullif(
            concat(replace(quoted, lit('""'), lit('"')), unquoted), lit("")
        ),
    )
