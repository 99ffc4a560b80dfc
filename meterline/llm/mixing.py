"""Interleave sources by target weight with proportionate-fair scheduling (Baruah et al., 1996).

The mixed stream is a sequence of slots, each holding one block from one source. Block `j` (0-based)
of a source with share `w` is released at slot `floor(j / w)` and is due before slot
`ceil((j + 1) / w)`. Each slot is assigned to the released block with the earliest deadline. This
meets every deadline, so after any number of slots each source deviates from its target share by
less than one block.

With integer weights the schedule is periodic, and the period is the sum of the weights. One period
is computed, limited to the blocks the sources have (see `slots`), and each block's slot is derived
from it with a join and a multiplication. Everything is implemented with the DataFrame API.
"""

import math
from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    coalesce,
    col,
    concat,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    sequence,
    shiftright,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import IntegralType

from meterline.llm.rows import pack_rows, unpack_rows
from meterline.llm.scratch import stored
from meterline.llm.slots import assign_slots
from meterline.session import get_shuffle_partitions
from meterline.sources.literals import create_literal_df

# Catch-all key for a weight shared by all unlisted sources, including null.
OTHER_SOURCES = None

_BUCKETS_PER_TASK = 16
_TURNS_PER_ROW = 256
_DECIMAL_PRECISION = 38
_INTEGER_DECIMAL_TYPE = f"decimal({_DECIMAL_PRECISION}, 0)"

Weights = Mapping[str | None, float] | DataFrame


def compute_damped_weights(docs: DataFrame, exponent: float = 0.5) -> DataFrame:
    """Compute a `weight` per `source`, damped so that large sources do not dominate the mix.

    Up to the mean source size, the weight is the document count. Above it, the weight is
    `floor(mean * (count / mean) ** exponent)`. The null source is excluded from the mean but
    weighted like any other. When mixed row by row, a source contributes at least `weight` rows.
    """
    counts_df = stored(docs.groupBy("source").count())
    doc_count = col("count")
    mean = lit(
        counts_df.filter("source IS NOT NULL").agg(avg(doc_count)).first()[0]
    ).cast("double")
    damped = least(doc_count, floor(mean * F.pow(doc_count / mean, exponent)))
    return counts_df.select(
        "source", when(doc_count > mean, damped).otherwise(doc_count).alias("weight")
    )


def with_schedule(
    docs: DataFrame,
    weights: Weights,
    size: Column | int = 1,
    block_size: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Add or replace the columns that locate each row in the mixed stream. No rows are dropped.

    Each source's rows are ordered by a seeded hash of `doc_id` and given offsets by a running total
    of `size`, which defaults to 1 and could be a token count. Null sizes and sizes below 1 count
    as 1. A row belongs to the `block` of length `block_size` that contains its start offset. Rows
    with the same id are consecutive.

    The other columns are the source's `target_share`, the block's `release`, `deadline` and
    `slot`, the row's `position` in the stream, and `in_mix`. `in_mix` is true until the first slot
    whose source is exhausted; later rows are surplus. Rows from a source without a positive weight
    get nulls and are not in the mix. Deadline ties are broken by source name, ascending.

    `weights` is either a mapping or, to scale to any number of sources, a DataFrame of `source` and
    integer `weight`. In a DataFrame, null matches only the null source. Weights are never rounded.
    """
    spark = docs.sparkSession
    stream_key, weights_df = _resolve_streams(spark, weights)
    sort_hash = xxhash64("doc_id", lit(seed))
    packed_df = pack_rows(
        docs,
        stream=stream_key,
        draw=sort_hash,
        bucket=shiftright(
            sort_hash,
            64 - (get_shuffle_partitions(spark) * _BUCKETS_PER_TASK).bit_length(),
        ),
        size=greatest(lit(1), lit(size)).cast("long"),
    )

    # Spread each source across many buckets, so only the bucket totals are summed in a single task.
    buckets_df = packed_df.groupBy("stream", "bucket").agg(F.sum("size").alias("size"))
    buckets_df = stored(
        buckets_df.withColumn("before", _preceding_size_sum(["stream"], ["bucket"]))
    )
    offset_in_bucket = _preceding_size_sum(
        ["stream", "bucket"], ["draw", "row.doc_id", "size"]
    )
    offsets_df = packed_df.join(buckets_df.drop("size"), ["stream", "bucket"]).select(
        "row", "stream", (col("before") + offset_in_bucket).alias("offset")
    )

    totals_df = buckets_df.groupBy("stream").agg(F.sum("size").alias("size"))
    num_blocks = _integer_divide(zeroifnull("size") + block_size - 1, block_size)
    streams_df = stored(
        weights_df.join(totals_df, "stream", "left").withColumn("blocks", num_blocks)
    )
    period, schedule_df = _build_period_schedule(streams_df, block_size)
    weight, block = col("tickets"), col("block")

    def with_slot(df: DataFrame) -> DataFrame:
        period_start = (_integer_divide(block, weight) * period).cast("long")
        return (
            df.withColumn("turn", coalesce(block % weight, block).cast("long"))
            .join(schedule_df, ["stream", "turn"], "left")
            .withColumn("slot", col("slot") + period_start)
        )

    first_missing_blocks_df = streams_df.withColumnRenamed("blocks", "block")
    (first_empty_slot,) = with_slot(first_missing_blocks_df).agg(F.min("slot")).first()
    weighted_df = offsets_df.join(
        streams_df.select("stream", "tickets"), "stream", "left"
    )
    return unpack_rows(
        with_slot(
            weighted_df.withColumn("block", _integer_divide(col("offset"), block_size))
        ),
        target_share=weight.cast("double") / period.cast("double"),
        block=when(weight.isNotNull(), block),
        **_release_and_deadline(block, period),
        slot=col("slot"),
        position=col("slot") * block_size + col("offset") % block_size,
        in_mix=coalesce(col("slot") < first_empty_slot, lit(False)),
    )


def sample_mixture(
    docs: DataFrame,
    weights: Weights,
    size: Column | int = 1,
    block_size: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Return the rows that `with_schedule` marks as `in_mix`, unchanged and in stream order."""
    packed_df = pack_rows(
        docs, doc_id=col("doc_id"), source=col("source"), size=lit(size)
    )
    scheduled_df = with_schedule(packed_df, weights, col("size"), block_size, seed)
    return unpack_rows(scheduled_df.filter("in_mix").orderBy("position"))


def _to_integer_weights(weights: Mapping[str | None, float]) -> dict[str | None, int]:
    """Scale the positive weights to the smallest integers with the same ratio.

    The result is sorted by source name, with `OTHER_SOURCES` last.
    """
    if not any(weights.values()) or not all(
        0 <= weight < math.inf for weight in weights.values()
    ):
        raise ValueError(
            "weights must be finite and not negative, and one must be positive"
        )
    names = sorted(
        filter(weights.get, weights), key=lambda name: (name is OTHER_SOURCES, name)
    )
    exact_weights = [Fraction(str(weights[name])) for name in names]
    shares = [weight / sum(exact_weights) for weight in exact_weights]
    period = math.lcm(*(share.denominator for share in shares))
    if period >= 10**_DECIMAL_PRECISION:
        raise ValueError(
            f"the ratio of the weights needs more than {_DECIMAL_PRECISION} digits"
        )
    return {name: int(share * period) for name, share in zip(names, shares)}


def _resolve_streams(spark: SparkSession, weights: Weights) -> tuple[Column, DataFrame]:
    """Return the stream key expression and the positive weights (`tickets`) per `stream`."""
    source = resolved_source = col("source").cast("string")
    if isinstance(weights, DataFrame):
        is_integral = isinstance(weights.schema["weight"].dataType, IntegralType)
        min_weight, max_weight = weights.agg(
            F.min(coalesce("weight", lit(-1))), F.max("weight")
        ).first()
        if not is_integral or (min_weight or 0) < 0 or max_weight == 0:
            raise ValueError(
                "weights must be whole and not negative, and one must be positive"
            )
        weights_df = weights
    else:
        weight_rows = [
            (name, str(weight)) for name, weight in _to_integer_weights(weights).items()
        ]
        weights_df = create_literal_df(
            spark, weight_rows, "source string, weight string"
        )
        resolved_source = when(
            source.isin([name for name in weights if name is not OTHER_SOURCES]), source
        )
    stream_weight = F.sum(col("weight").cast(_INTEGER_DECIMAL_TYPE)).alias("tickets")
    streams_df = weights_df.groupBy(_stream_key(source).alias("stream")).agg(
        stream_weight
    )
    return _stream_key(resolved_source), streams_df.filter("tickets > 0")


def _stream_key(name: Column) -> Column:
    """Build a non-null join key that sorts by name, nulls last."""
    return coalesce(concat(lit("0"), name), lit("1"))


def _release_and_deadline(block: Column, period: Column) -> dict[str, Column]:
    weight = col("tickets")
    return {
        "release": _integer_divide(block * period, weight),
        "deadline": _integer_divide((block + 1) * period - 1, weight) + 1,
    }


def _integer_divide(dividend: Column, divisor: Column | int) -> Column:
    return call_function("div", dividend, lit(divisor))


def _preceding_size_sum(partition_cols: list[str], order_cols: list[str]) -> Column:
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum("size").over(window) - col("size")


def _build_period_schedule(
    streams_df: DataFrame, block_size: int
) -> tuple[Column, DataFrame]:
    """Return the period length and the `slot` within the period for each `stream` and `turn`.

    A stream's turns end at its first missing block, so the work is bounded by the data size
    regardless of the precision of the weights.
    """
    required_turns = col("blocks") + 1
    streams_df = streams_df.withColumn(
        "turns", least("tickets", required_turns).cast("long")
    )
    stats = streams_df.agg(
        F.sum("tickets"),
        F.sum("turns"),
        F.max(required_turns),
        F.max(required_turns / expr("double(tickets)")),
    ).first()
    period_len, num_turns, max_blocks, max_periods = (stat or 0 for stat in stats)
    if (
        int(period_len) * max_blocks >= 10**_DECIMAL_PRECISION
        or int(period_len) * max_periods * block_size >= 2**62
    ):
        raise ValueError(
            "the weights are too far apart to number the positions of so many rows"
        )
    period = lit(str(period_len)).cast(_INTEGER_DECIMAL_TYPE)

    chunk_starts = sequence(lit(0), col("turns") - 1, lit(_TURNS_PER_ROW))
    chunk_end = least(col("first") + _TURNS_PER_ROW, "turns") - 1
    turns_df = (
        streams_df.withColumn("first", explode(chunk_starts))
        .repartition(get_shuffle_partitions(streams_df.sparkSession), "stream", "first")
        .withColumn("turn", explode(sequence("first", chunk_end)))
        .withColumns(_release_and_deadline(col("turn"), period))
        .select("stream", "turn", "release", "deadline")
    )
    return period, stored(
        assign_slots(turns_df, num_turns, "stream").select("stream", "turn", "slot")
    )
