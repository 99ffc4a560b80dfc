"""Calendar attributes derived from timestamps in UTC."""

from datetime import UTC, datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    concat,
    date_format,
    date_from_unix_date,
    datediff,
    dayofweek,
    element_at,
    floor,
    get,
    last_day,
    lit,
    pmod,
    quarter,
    split,
    to_date,
    unix_seconds,
    weekofyear,
    year,
)

MINUTE, HOUR, DAY = 60, 3600, 86400

SUNDAY, MONDAY, TUESDAY, WEDNESDAY, THURSDAY, FRIDAY, SATURDAY = range(1, 8)

# A name lookup is much faster than date formatting.
DAY_NAMES = "Sunday Monday Tuesday Wednesday Thursday Friday Saturday"
MONTH_NAMES = "January February March April May June July August September October November December"

# Time-of-day periods and their hour ranges.
DAY_PERIODS = {
    "Late Night": range(0, 6),
    "Morning Rush": range(6, 10),
    "Midday": range(10, 16),
    "Evening Rush": range(16, 20),
    "Night": range(20, 24),
}

# Holidays on a fixed (month, day): New Year's Day, Independence Day and Christmas Day.
FIXED_HOLIDAYS = ((1, 1), (7, 4), (12, 25))

# Holidays on a (month, weekday, occurrence), where -1 means last: Memorial Day and Thanksgiving.
FLOATING_HOLIDAYS = ((5, MONDAY, -1), (11, THURSDAY, 4))


def utc_literal(moment: datetime) -> Column:
    """Return a timestamp literal, treating a naive datetime as UTC rather than local time."""
    return lit(moment if moment.tzinfo else moment.replace(tzinfo=UTC))


def epoch_period(moment: Column | str, period_seconds: int) -> Column:
    """Return the number of whole periods of the given length since the Unix epoch."""
    return floor(unix_seconds(moment) / period_seconds)


def time_key(moment: Column | str) -> Column:
    """Compute the numeric yyyyMMddHHmm key using arithmetic, which is faster than formatting."""
    day = date_from_unix_date(epoch_period(moment, DAY).cast("int"))
    date_part = year(day).cast("long") * 10_000 + F.month(day) * 100 + F.day(day)
    hour = pmod(epoch_period(moment, HOUR), 24)
    minute = pmod(epoch_period(moment, MINUTE), 60)
    return date_part * 10_000 + hour * 100 + minute


def time_period(moment: Column | str) -> Column:
    """Return the name of the timestamp's time-of-day period."""
    period_by_hour = [name for name, hours in DAY_PERIODS.items() for _ in hours]
    return get(lit(period_by_hour), F.hour(moment))


def is_weekend(moment: Column | str) -> Column:
    """Return whether the date is a Saturday or Sunday."""
    return dayofweek(moment).isin(SATURDAY, SUNDAY)


def hour_slot(moment: Column | str) -> Column:
    """Return the hour of day as 0-23 on weekdays and 24-47 on weekends."""
    return F.hour(moment) + is_weekend(moment).cast("int") * 24


def _is_nth_weekday(day: Column, month: int, weekday: int, occurrence: int) -> Column:
    if occurrence > 0:
        ordinal = ceil(F.day(day) / 7)
    else:
        ordinal = -1 - floor(datediff(last_day(day), day) / 7)
    return (
        (F.month(day) == month) & (dayofweek(day) == weekday) & (ordinal == occurrence)
    )


def is_holiday(moment: Column | str) -> Column:
    """Return whether the date is a holiday. Weekend holidays are not shifted to a weekday."""
    day = to_date(moment)
    fixed = [
        (F.month(day) == month) & (F.day(day) == day_num)
        for month, day_num in FIXED_HOLIDAYS
    ]
    floating = [_is_nth_weekday(day, *holiday) for holiday in FLOATING_HOLIDAYS]
    return reduce(or_, fixed + floating)


def fiscal_quarter(moment: Column | str, start_month: int = 1) -> Column:
    """Return the quarter ('Q1' to 'Q4') for a fiscal year beginning in `start_month`."""
    months_elapsed = pmod(F.month(moment) - start_month, 12)
    return concat(lit("Q"), (floor(months_elapsed / 3) + 1).cast("string"))


def calendar_attributes(
    moment: Column | str, fiscal_start_month: int = 1
) -> dict[str, Column]:
    """Return all time dimension attributes, keyed by column name and in schema order."""
    day = to_date(moment)
    return {
        "date": day,
        "year": year(day),
        "quarter": quarter(day),
        "month": F.month(day),
        "day": F.day(day),
        "dayofweek": dayofweek(day),
        "weekofyear": weekofyear(day),
        "hour": F.hour(moment),
        "minute": F.minute(moment),
        "dayname": element_at(split(lit(DAY_NAMES), " "), dayofweek(day)),
        "monthname": element_at(split(lit(MONTH_NAMES), " "), F.month(day)),
        "yearmonth": date_format(moment, "yyyy-MM"),
        "is_weekend": is_weekend(day),
        "time_period": time_period(moment),
        "time_key": time_key(moment),
        "is_holiday": is_holiday(day),
        "fiscal_quarter": fiscal_quarter(day, fiscal_start_month),
    }
