"""Distributed earliest-deadline-first scheduling of blocks, without iterating over the slots.

Blocks are ranked by deadline. A block never waits for a later-ranked one, so the blocks below any
rank form an independent queue, and a running sum shows which slots that queue leaves free. Doing
this for 15 ranks at once gives each slot the first hexadecimal digit of its block's rank. Blocks
and slots that share a digit form a subproblem one sixteenth the size, which yields the next digit.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    lit,
    log1p,
    shiftright,
    struct,
    zeroifnull,
)

from meterline.llm.scratch import stored
from meterline.operators.running import with_preceding_max, with_preceding_sum
from meterline.session import get_shuffle_partitions

_DIGIT_BITS = 4
_RANGES_PER_TASK = 16
_SMALL_GROUP_SIZE = 256


def assign_slots(blocks: DataFrame, num_blocks: int, tie_break_col: str) -> DataFrame:
    """Assign a `slot` to each of `num_blocks` blocks, based on its `release` and `deadline`.

    Starting from 0, each slot goes to the released block with the lowest deadline and then
    `tie_break_col`, which together must be unique. A slot stays empty if no block is waiting.
    """
    num_ranges = get_shuffle_partitions(blocks.sparkSession) * _RANGES_PER_TASK

    def to_range_id(time_col: str) -> Column:
        # Blocks become sparse beyond slot `num_blocks`, so use wider ranges there.
        return floor(log1p(col(time_col) / max(num_blocks, 1)) * num_ranges)

    keyed = blocks.withColumns(
        {"one": lit(1), "urgency": struct("deadline", tie_break_col)}
    )
    ranked = with_preceding_sum(
        keyed, "rank", "one", "urgency", to_range_id("deadline")
    )
    ranked = stored(ranked.drop("urgency"))

    releases = ranked.select(col("release").alias("time"), "rank", "one")
    queued = with_preceding_sum(
        releases.drop("rank"), "ahead", "one", "time", to_range_id("time")
    )
    queued = queued.withColumn("idle", col("time") - col("ahead"))
    queued = with_preceding_max(
        queued, "idle_before", "idle", "ahead", to_range_id("time")
    )
    slots = queued.selectExpr("ahead + greatest(idle, idle_before)", "0L", "true")
    events = releases.selectExpr("time", "rank", "false AS is_slot").union(slots)
    events = events.withColumn("range", to_range_id("time"))

    for shift in reversed(range(0, max(num_blocks - 1, 0).bit_length(), _DIGIT_BITS)):
        group_size = min(num_blocks, 1 << (shift + _DIGIT_BITS))
        digits = range(1, ((group_size - 1) >> shift) + 1)
        by_range = group_size > max(num_blocks // num_ranges, _SMALL_GROUP_SIZE)
        events = _with_next_digit(
            stored(events) if by_range else events, shift, digits, by_range
        )
    assigned_slots = events.filter("is_slot").select("rank", col("time").alias("slot"))
    return ranked.join(assigned_slots, "rank").select(*blocks.columns, "slot")


def _with_next_digit(
    events: DataFrame, shift: int, digits: range, by_range: bool
) -> DataFrame:
    """Add the digit at `shift` to each slot's `rank`. `by_range` partitions groups across tasks.

    `level_d` is the running count of releases with a digit below `d`, minus the running count of
    slots. Those blocks leave a slot free if the level reaches a new minimum there. The slot's digit
    is the number of levels that do so.
    """
    partition_keys = ["group", "range"] if by_range else ["group"]
    event_window = Window.partitionBy(*partition_keys).orderBy(
        "time", "is_slot", "rank"
    )
    running_window = event_window.rowsBetween(Window.unboundedPreceding, 0)
    preceding_window = event_window.rowsBetween(Window.unboundedPreceding, -1)
    digit_sql = f"shiftright(rank, {shift}) % {2**_DIGIT_BITS}"
    net_releases = {
        d: expr(f"sum(if(is_slot, -1, int({digit_sql} < {d})))") for d in digits
    }

    grouped = events.withColumn("group", shiftright("rank", shift + _DIGIT_BITS))
    levels = grouped.withColumns(
        {f"level_{d}": net_releases[d].over(running_window) for d in digits}
    )
    min_levels = levels.withColumns(
        {f"low_{d}": F.min(f"level_{d}").over(preceding_window) for d in digits}
    )
    if by_range:
        range_totals = levels.groupBy(*partition_keys).agg(
            *[net_releases[d].alias(f"net_{d}") for d in digits],
            *[F.min(f"level_{d}").alias(f"low_{d}") for d in digits],
        )
        min_levels = min_levels.join(
            _preceding_min_levels(range_totals, digits), partition_keys
        )
    else:
        min_levels = min_levels.withColumns({f"carried_{d}": lit(0) for d in digits})
    slot_digit_sql = " + ".join(
        f"bigint(level_{d} < least(low_{d}, carried_{d}))" for d in digits
    )
    rank = expr(f"rank + if(is_slot, shiftleft({slot_digit_sql}, {shift}), 0)")
    return min_levels.withColumn("rank", rank).select(*events.columns)


def _preceding_min_levels(range_totals: DataFrame, digits: range) -> DataFrame:
    """Return the minimum levels before each range of a group, relative to its starting levels."""
    range_window = Window.partitionBy("group").orderBy("range")
    preceding_window = range_window.rowsBetween(Window.unboundedPreceding, -1)
    start_levels = {
        f"start_{d}": zeroifnull(F.sum(f"net_{d}").over(preceding_window))
        for d in digits
    }
    min_levels = {
        f"lowest_{d}": expr(f"min(start_{d} + low_{d})").over(preceding_window)
        for d in digits
    }
    carry_exprs = [f"least(lowest_{d}, 0) - start_{d} AS carried_{d}" for d in digits]
    return (
        range_totals.withColumns(start_levels)
        .withColumns(min_levels)
        .selectExpr("`group`", "`range`", *carry_exprs)
    )
