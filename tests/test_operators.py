"""Test generic operators against brute-force results, covering nulls, ties and skewed keys."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.errors import NumberFormatException
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    floor,
    lit,
    sort_array,
    spark_partition_id,
)
from pyspark.sql.types import StructType

from meterline.operators import graphs, joins
from meterline.operators.bitsets import find_duplicate_values
from meterline.operators.numbering import with_row_numbers
from meterline.operators.quantiles import (
    MAX_BAND_VALUES,
    _narrow_to_quantile_bands,
    exact_quantiles,
)
from meterline.operators.ranking import latest_per_key
from meterline.operators.reshape import unpivot_metrics, conform_to_schema
from meterline.operators.running import with_preceding_max, with_preceding_sum
from meterline.operators.sketches import heavy_hitters
from meterline.operators.transport import min_cost_flow
from meterline.session import settings
from meterline.sources.literals import create_literal_df
from tests.brute_force import compute_shortest_paths, compute_stationary_distribution
from tests.comparison import collect_sorted_rows


def nulls_first(row: tuple) -> list:
    return [(value is not None, value) for value in row]


@pytest.mark.parametrize("rows_per_task", [None, 900, 40])
@pytest.mark.parametrize("broadcast_bytes", ["0", "1000000"])
def test_row_numbers_match_global_sort(spark, rows_per_task, broadcast_bytes):
    rng = random.Random(3)
    rows = [
        (rng.randrange(-90_000, 90_000), rng.choice([None, "", "a", "é"]))
        for _ in range(900)
    ]
    rows += [(70, "copy")] * 400 + [(rng.randrange(70, 90), None) for _ in range(200)]
    rng.shuffle(rows)
    df = create_literal_df(spark, rows, "time long, label string")
    with settings(spark, {joins.BROADCAST_SETTING: broadcast_bytes}):
        bucket = floor(col("time") / 10)
        actual = collect_sorted_rows(
            with_row_numbers(df, "id", ["time"], bucket, 2**40, rows_per_task)
        )
    expected = enumerate(sorted(rows, key=nulls_first), start=2**40 + 1)
    assert actual == [(row_number, *row) for row_number, row in expected]


def test_row_numbers_are_stable_after_filtering_and_repartitioning(spark):
    df = spark.range(20_000).select((col("id") * 7919 % 20_000).alias("time"))
    numbered_df = with_row_numbers(df, "id", ["time"], col("time"), rows_per_task=1500)
    partition_counts_df = numbered_df.groupBy(spark_partition_id()).count()
    assert partition_counts_df.agg(F.max("count")).first()[0] <= 1500 * 1.25
    for downstream_df in (
        numbered_df,
        numbered_df.coalesce(2),
        numbered_df.repartition(3),
        numbered_df.distinct(),
    ):
        actual = collect_sorted_rows(downstream_df.filter("time % 1000 = 7"))
        assert actual == [(time + 1, time) for time in range(7, 20_000, 1000)]


@pytest.mark.parametrize("band_values", [1, MAX_BAND_VALUES])
@pytest.mark.parametrize("method", ["linear", "lower"])
def test_exact_quantiles_match_numpy(spark, method, band_values):
    rng = random.Random(4)
    groups = {
        None: [rng.gauss(0, 50) for _ in range(501)],
        1: [7.5],
        2: [52.0] * 900 + [-0.0, 0.0, 1e300, -1e300],
        3: [10 + rng.random() / 1e6 for _ in range(300)],
    }
    rows = [(key, value) for key, values in groups.items() for value in values] + [
        (4, None)
    ]
    quantiles = {"low": 0, "q1": 0.25, "median": 0.5, "p99": 0.99, "high": 1}
    df = create_literal_df(spark, rows, "key int, value double")
    result_df = exact_quantiles(
        df, ["key"], "value", quantiles, method == "linear", band_values
    )
    assert {key: stats for key, *stats in result_df.collect()} == {
        key: pytest.approx(
            [
                len(values),
                *np.quantile(values, list(quantiles.values()), method=method),
            ],
            rel=1e-12,
        )
        for key, values in groups.items()
    }


def test_dense_quantile_band_is_narrowed_to_size_limit(spark):
    values = [10 + n / 1e12 for n in range(2000)] + [10.001, float("inf"), float("nan")]
    counts_df = create_literal_df(
        spark, [(value, 1) for value in values], "value double, _count long"
    )
    band_rows = (
        _narrow_to_quantile_bands(counts_df, [], "value", [lit(700)], 5)
        .orderBy("value")
        .collect()
    )
    assert len(band_rows) <= 5 and band_rows[0].value_count == len(values)
    assert band_rows[700 - band_rows[0]["_start"]].value == values[700]


def test_running_aggregates_carry_across_blocks(spark):
    rng = random.Random(5)
    positions = sorted(rng.sample(range(-500, 500), 200))
    values = [rng.choice([None, rng.randrange(-5, 500)]) for _ in positions]
    df = create_literal_df(spark, zip(positions, values), "place int, value int")
    block = floor(col("place") / 16)
    summed_df = with_preceding_sum(df, "total", "value", "place", block)
    actual = collect_sorted_rows(
        with_preceding_max(summed_df, "highest", "value", "place", block)
    )
    prefixes = [
        [value for value in values[:n] if value is not None] for n in range(len(values))
    ]
    assert [row[2:] for row in actual] == [
        (sum(prefix), max(prefix, default=None)) for prefix in prefixes
    ]


def test_finds_duplicates_across_bitset_word_boundaries(spark):
    values = [*range(-130, 130), -65, 0, 63, 63, 64, None, None, 2**63 - 1, -(2**63)]
    df = create_literal_df(spark, [(value,) for value in values], "id long")
    assert collect_sorted_rows(find_duplicate_values(df, "id")) == [
        (-65, 2),
        (0, 2),
        (63, 3),
        (64, 2),
        (None, 2),
    ]


def test_keyed_operators_are_null_safe(spark):
    df = create_literal_df(
        spark, [(None, 1), (None, 2), (None, 2), (1, 1), (2, 1)], "key int, n int"
    )
    keys_df = create_literal_df(spark, [(None,), (2,)], "key int")
    assert collect_sorted_rows(latest_per_key(df, ["key"], ["n"])) == [
        (1, 1),
        (2, 1),
        (None, 2),
    ]
    assert collect_sorted_rows(
        joins.join_null_safe(df, keys_df, ["key"], "left_anti")
    ) == [(1, 1)]
    assert joins.prefilter_by_key_hash(df, keys_df, ["key"]).count() == 4


def test_conform_to_schema_truncates_fractions_but_never_casts_booleans_to_numbers(
    spark,
):
    df = create_literal_df(
        spark, [(2.9, True, "many")], "count double, paid boolean, fare string"
    )
    schema = StructType.fromDDL("fare double, count int, paid int, absent string")
    assert collect_sorted_rows(conform_to_schema(df, schema, strict=False)) == [
        (None, 2, None, None)
    ]
    with pytest.raises(TypeError, match="paid"):
        conform_to_schema(df, schema)
    with pytest.raises(NumberFormatException):
        conform_to_schema(df, schema[:2]).collect()


def test_unpivots_summary_to_metric_rows(spark):
    summary_df = create_literal_df(spark, [(3, None)], "trips long, mean double")
    assert collect_sorted_rows(unpivot_metrics(summary_df)) == [
        ("mean", None),
        ("trips", "3"),
    ]


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    item = expr("CASE WHEN id % 3 = 0 THEN -1 WHEN id % 50 = 1 THEN -2 ELSE id END")
    result_df = heavy_hitters(spark.range(90_000), item, share=0.01)
    estimates = {row.item: row.estimate for row in result_df.collect()}
    assert estimates == pytest.approx({-1: 30_000, -2: 1200}, abs=90_000 * 0.01 / 4)


def test_shortest_paths_break_ties_by_hop_count_and_handle_long_chains(spark):
    rng = random.Random(6)
    edges = {tuple(rng.sample(range(12), 2)): rng.randrange(4) for _ in range(40)}
    edges |= {(node, node + 1): 5 for node in range(11, 30)}
    rows = [(*edge, cost) for edge, cost in edges.items()]
    paths_df = graphs.shortest_paths(
        create_literal_df(spark, rows, "source int, target int, cost int")
    )
    assert {
        (src, dst): (cost, hops) for src, dst, cost, hops in paths_df.collect()
    } == compute_shortest_paths(edges)


def test_connected_components_with_long_chain_star_and_isolated_nodes(spark):
    chain, star = range(300), range(300, 400)
    edges = [*itertools.pairwise(chain), *((leaf, star[0]) for leaf in star)]
    components_df = graphs.connected_components(
        spark.range(402).toDF("node"),
        create_literal_df(spark, edges, "source long, target long"),
    )
    members_df = components_df.groupBy("component").agg(
        sort_array(collect_list("node"))
    )
    assert sorted(nodes for _, nodes in members_df.collect()) == [
        [*chain],
        [*star],
        [400],
        [401],
    ]


@pytest.mark.parametrize("size_limit", [0, 100_000], ids=["shuffled", "broadcast"])
def test_page_rank_with_cycle_self_loop_and_dangling_nodes(spark, size_limit):
    edges = {(0, 1): 1, (1, 0): 9, (2, 0): 1, (2, 3): 5, (3, 3): 2, (4, 5): 1}
    rows = [(*edge, weight) for edge, weight in edges.items()]
    edges_df = create_literal_df(spark, rows, "source long, target long, weight long")
    with settings(spark, {joins.BROADCAST_SETTING: str(size_limit)}):
        ranks_df = graphs.page_rank(spark.range(7).toDF("node"), edges_df)
    assert dict(ranks_df.collect()) == pytest.approx(
        compute_stationary_distribution(range(7), edges), rel=1e-4
    )


@pytest.mark.parametrize("seed", range(25))
def test_min_cost_flow_maximizes_flow_at_minimum_cost(seed):
    rng = np.random.default_rng(seed)
    supply = rng.integers(1, 3, 3)
    demand = rng.integers(1, 4, 3)
    cost = np.where(rng.random((3, 3)) < 0.3, np.inf, rng.integers(0, 9, (3, 3)))
    sources = np.repeat(range(3), supply)
    feasible_scores = []
    for targets in itertools.product([None, 0, 1, 2], repeat=len(sources)):
        moves = [edge for edge in zip(sources, targets) if edge[1] is not None]
        inflow, total_cost = Counter(targets), sum(cost[edge] for edge in moves)
        if total_cost < np.inf and all(
            inflow[target] <= demand[target] for target in range(3)
        ):
            feasible_scores.append((-len(moves), total_cost))

    flow = min_cost_flow(supply, demand, cost)
    assert (flow.sum(axis=1) <= supply).all() and (flow.sum(axis=0) <= demand).all()
    assert (-flow.sum(), flow[flow > 0] @ cost[flow > 0]) == min(feasible_scores)
