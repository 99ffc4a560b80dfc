"""Build literal predicates from a batch's dates so that table scans can skip files.

Joining on the dates would require a full scan. The number of dates is bounded by the calendar.
"""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, isnull

from meterline.functions.calendar import HOUR, epoch_period

_DAY = 24 * HOUR
_MAX_RANGES = 32


@dataclass(frozen=True)
class DateRanges:
    """Half-open [start, end) ranges of epoch days, with a flag for null timestamps."""

    runs: list[tuple[int, int]]
    has_null: bool

    @classmethod
    def of(cls, df: DataFrame, timestamp_col: str) -> "DateRanges":
        """Build ranges covering all values of `timestamp_col`, splitting only at the widest gaps."""
        distinct_days = {
            day
            for (day,) in df.select(epoch_period(timestamp_col, _DAY))
            .distinct()
            .collect()
        }
        days = sorted(distinct_days - {None})
        gaps = [
            (day + 1, next_day)
            for day, next_day in zip(days, days[1:])
            if day + 1 < next_day
        ]
        widest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_RANGES - 1]
        boundaries = (
            [days[0], *sorted(sum(widest_gaps, ())), days[-1] + 1] if days else []
        )
        return cls(list(zip(boundaries[::2], boundaries[1::2])), None in distinct_days)

    def hold(self, timestamp_col: str) -> Column:
        """Return a predicate matching timestamps in any range, and nulls if `has_null` is set."""
        in_range = self.meet(timestamp_col, timestamp_col)
        return in_range | isnull(timestamp_col) if self.has_null else in_range

    def meet(
        self, start_col: str, end_col: str, margin: timedelta = timedelta(0)
    ) -> Column:
        """Return a predicate matching intervals that overlap any range padded by `margin`."""
        margin_seconds = int(margin.total_seconds())
        predicates = [
            f"{end_col} >= timestamp_seconds({start_day * _DAY - margin_seconds})"
            f" AND {start_col} < timestamp_seconds({end_day * _DAY + margin_seconds})"
            for start_day, end_day in self.runs
        ]
        return expr(" OR ".join(predicates) or "false")
