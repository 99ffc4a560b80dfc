"""Numeric parsing and rounding.

Strings are validated with a regex before casting. A cast alone is too permissive (it accepts 'NaN',
'1d' and a leading tab), and each failed cast incurs the cost of an exception on the executor.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, reverse, rint, when

_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
_PLAIN_DECIMAL_PATTERN = r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *\z"


def integer_from_text(text: Column) -> Column:
    """Parse a long, allowing a sign and surrounding spaces. Other input, such as '7.0', is null."""
    # Fast path: the cast is reliable for strings that start and end with a digit and have no
    # decimal point, so nearly all rows skip the regex.
    is_plain = (
        _starts_with_digit(text)
        & _starts_with_digit(reverse(text))
        & ~text.contains(".")
    )
    return when(is_plain | text.rlike(_INTEGER_PATTERN), text.try_cast("long"))


def _starts_with_digit(text: Column) -> Column:
    """Check for a leading digit with a range comparison (':' follows '9' in byte order)."""
    return (text >= "0") & (text < ":")


def is_plain_decimal(text: Column) -> Column:
    """Match digits with optional sign, decimal point and space padding; no exponent or comma."""
    return text.rlike(_PLAIN_DECIMAL_PATTERN)


def decimal_from_text(text: Column) -> Column:
    """Parse a plain decimal string as a double, returning null for other input."""
    return when(is_plain_decimal(text), text.try_cast("double"))


def round_half_up(value: Column, digits: int = 2) -> Column:
    """Round half up, matching `F.round` but about eight times faster.

    `F.round` converts every double to a decimal. That only matters near a tie, so all other
    values are rounded in floating point. Adding zero normalizes -0.0 to 0.0.
    """
    scaled = value * 10**digits
    rounded = rint(scaled)
    use_fast_path = (F.abs(scaled - rounded) < 0.499) & (F.abs(scaled) < 1e11)
    return when(use_fast_path, rounded / 10**digits + 0.0).otherwise(
        F.round(value, digits)
    )


def cents(dollars: Column) -> Column:
    """Convert to whole cents, rounding ties away from zero. Return a double to avoid overflow."""
    scaled = dollars * 100
    # `rint` rounds half to even, so first scale ties away from zero by machine epsilon.
    return rint(when(F.abs(scaled % 1) == 0.5, scaled * (1 + 2**-52)).otherwise(scaled))


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 for empty or all-null input."""
    return coalesce(F.sum(value), lit(0))
