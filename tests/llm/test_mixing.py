"""Tests for the mixing schedule, checked against an earliest-deadline-first simulation."""

import heapq
import math
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, lit, when

from meterline.llm.mixing import (
    OTHER_SOURCES,
    compute_damped_weights,
    sample_mixture,
    with_schedule,
)
from meterline.sources.literals import create_literal_df


def make_corpus(spark, sizes: dict):
    sources = [source for source, size in sizes.items() for _ in range(size)]
    return create_literal_df(spark, enumerate(sources), "doc_id long, source string")


def simulate_slot_schedule(
    shares: dict[str, Fraction], block_counts: dict[str, int]
) -> list[str]:
    """Return the source scheduled in each slot, stopping when the next source is exhausted."""
    scheduled, order = Counter(), []
    while True:
        released = [
            source
            for source in sorted(shares)
            if scheduled[source] // shares[source] <= len(order)
        ]
        next_source = min(
            released,
            key=lambda source: math.ceil((scheduled[source] + 1) / shares[source]),
        )
        if scheduled[next_source] == block_counts[next_source]:
            return order
        scheduled[next_source] += 1
        order.append(next_source)


@pytest.mark.parametrize(
    "weights",
    [{"a": 0.7, "b": 0.1, "c": 0.1, "d": 0.1}, {"a": 13, "b": 7, "c": 2, "d": 1}],
)
def test_every_source_stays_within_one_block_of_its_share(spark, weights):
    sizes = {"a": 400, "b": 150, "c": 50, "d": 45}
    exact_weights = {
        source: Fraction(str(weight)) for source, weight in weights.items()
    }
    shares = {
        source: weight / sum(exact_weights.values())
        for source, weight in exact_weights.items()
    }
    rows = (
        with_schedule(make_corpus(spark, sizes), weights).orderBy("position").collect()
    )
    assert sorted(row.doc_id for row in rows) == list(range(sum(sizes.values())))
    assert all(row.release <= row.slot < row.deadline for row in rows)

    mixture_rows = [row for row in rows if row.in_mix]
    scheduled = Counter()
    assert [row.source for row in mixture_rows] == simulate_slot_schedule(shares, sizes)
    for slot, row in enumerate(mixture_rows):
        scheduled[row.source] += 1
        assert row.position == slot
        assert all(
            abs(scheduled[source] - (slot + 1) * share) < 1
            for source, share in shares.items()
        )


def test_blocks_can_be_measured_in_tokens(spark):
    docs_df = make_corpus(spark, {"long": 100, "short": 1000})
    token_count = when(col("source") == "long", 50).otherwise(5)
    rows = sample_mixture(
        docs_df, {"long": 1, "short": 1}, token_count, block_size=100
    ).collect()
    assert [row.source for row in rows] == (["long"] * 2 + ["short"] * 20) * 50


def test_order_depends_on_seed_but_not_partitioning(spark):
    docs_df = make_corpus(spark, {"a": 60, "b": 30})
    weights = {"a": 2, "b": 1}
    baseline = sample_mixture(docs_df, weights).collect()
    assert baseline == sample_mixture(docs_df.repartition(5), weights).collect()
    assert baseline != sample_mixture(docs_df, weights, seed=1).collect()


def test_handles_unlisted_sources_nulls_and_duplicates(spark):
    rows = [
        (1, "a"),
        (1, "a"),
        (None, "a"),
        (2, None),
        (3, "unlisted"),
        (4, "unwanted"),
    ]
    docs_df = create_literal_df(spark, rows, "doc_id long, source string")
    docs_df = docs_df.withColumns({"stream": lit("mine"), "slot": lit("mine")})

    def flag_source_a_slots(weights: dict) -> dict:
        result_rows = (
            with_schedule(docs_df, weights)
            .filter("stream = 'mine'")
            .orderBy("slot")
            .collect()
        )
        assert len(result_rows) == len(rows)
        return {row.slot: row.source == "a" for row in result_rows if row.in_mix}

    assert flag_source_a_slots({"a": 1, "unwanted": 0}) == {0: True, 1: True, 2: True}
    assert flag_source_a_slots({"a": 1, "unwanted": 0, OTHER_SOURCES: 1}) == {
        slot: slot % 2 == 0 for slot in range(5)
    }
    assert flag_source_a_slots({"a": 1, "absent": 1}) == {0: True}


def test_damping_downsamples_dominant_source_and_tiny_sources_do_not_truncate_mixture(
    spark,
):
    docs_df = make_corpus(
        spark, {"hot": 9000, "b": 1500, "c": 1496, "tiny": 1, None: 3}
    )
    counts = Counter(
        row.source
        for row in sample_mixture(docs_df, compute_damped_weights(docs_df)).collect()
    )
    assert (
        counts["b"] == 1500
        and counts["c"] == 1496
        and counts["tiny"] + counts[None] == 4
    )
    assert counts["hot"] == pytest.approx(math.sqrt(9000 * 3000), abs=10)


def make_large_corpus(spark, sizes: dict):
    sizes_df = create_literal_df(spark, sizes.items(), "source string, size long")
    return sizes_df.selectExpr("explode(sequence(1, size)) AS doc_id", "source")


def assert_earliest_deadline_first(rows: list, weights: dict, sizes: dict) -> None:
    """Check shares, release times and deadlines, and compare slots to a heap-based scheduler."""
    total = sum(weights.values())
    assert len({row.slot for row in rows}) == len(rows) == sum(sizes.values())
    for _, source, share, block, release, deadline, slot, _, _ in rows:
        weight = weights[source]
        assert math.isclose(share, weight / total, rel_tol=1e-12)
        assert (
            block * total // weight
            == release
            <= slot
            < deadline
            == -(-(block + 1) * total // weight)
        )

    scheduled = Counter()
    order = []
    ready = []
    pending = {0: list(weights)}
    while True:
        for name in pending.pop(len(order), []):
            deadline = -(-(scheduled[name] + 1) * total // weights[name])
            heapq.heappush(ready, (deadline, name is None, name))
        *_, name = heapq.heappop(ready)
        if scheduled[name] == sizes[name]:
            break
        scheduled[name] += 1
        order.append(name)
        pending.setdefault(
            max(scheduled[name] * total // weights[name], len(order)), []
        ).append(name)
    assert {row.slot: row.source for row in rows if row.in_mix} == dict(
        enumerate(order)
    )


def test_many_small_sources_get_separate_quotas_and_deadlines(spark):
    sizes = {"hot": 2000} | {f"small{n}": 1 + n % 7 for n in range(1000)}
    docs_df = make_large_corpus(spark, sizes)
    rows = with_schedule(docs_df, compute_damped_weights(docs_df)).collect()
    mean_size = Fraction(sum(sizes.values()), len(sizes))
    quotas = {
        source: min(size, math.isqrt(int(size * mean_size)))
        for source, size in sizes.items()
    }
    assert Counter(row.source for row in rows if row.in_mix) >= Counter(quotas)
    assert_earliest_deadline_first(rows, quotas, sizes)


def test_large_mixture_retains_rare_and_null_sources(spark):
    sizes = {"hot": 66_000, "rare": 9, "lone": 1, None: 15} | {
        f"s{n}": 7000 for n in range(19)
    }
    docs_df = make_large_corpus(spark, sizes)
    rows = with_schedule(docs_df, compute_damped_weights(docs_df)).collect()
    quotas = sizes | {"hot": math.isqrt(66_000 * 199_010 // 22)}
    assert Counter(row.source for row in rows if row.in_mix) >= Counter(quotas)
    assert_earliest_deadline_first(rows, quotas, sizes)


@pytest.mark.parametrize(
    "weights",
    [{"a": 0.6, "b": 0.39998, "c": 0.00002}, {"a": 2 / 3, "b": 1 / 7, "c": 1e-5 / 3}],
)
def test_high_precision_weights_are_not_rounded(spark, weights):
    sizes = {"a": 9000, "b": 6000, "c": 1}
    rows = with_schedule(make_large_corpus(spark, sizes), weights).collect()
    exact_weights = {
        source: Fraction(str(weight)) for source, weight in weights.items()
    }
    assert_earliest_deadline_first(rows, exact_weights, sizes)


def test_empty_input_returns_empty_mixture_and_plan_has_no_python_udfs(spark):
    empty_df = make_corpus(spark, {})
    assert sample_mixture(empty_df, compute_damped_weights(empty_df)).count() == 0
    plan = (
        with_schedule(make_corpus(spark, {"a": 3}), {"a": 1})
        ._jdf.queryExecution()
        .toString()
    )
    assert "Python" not in plan and "Arrow" not in plan


@pytest.mark.parametrize("weights", [{}, {"a": 0}, {"a": 1, "b": -1}, {"a": math.nan}])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError, match="weights"):
        with_schedule(make_corpus(spark, {}), weights)
