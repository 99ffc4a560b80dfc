"""Tests for the Jaccard similarity join, checked against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, create_map, lit

from meterline.llm.components import find_connected_components
from meterline.llm.jaccard_join import cluster_near_duplicates, remove_near_duplicates
from meterline.llm.segment_index import select_cheapest_probes, build_index_entries
from meterline.llm.segments import assign_size_bands
from meterline.sources.literals import create_literal_df
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    perturb_words,
    compute_component_labels,
)


def shingles(text: str | None, length: int) -> set[tuple]:
    words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    starts = range(max(len(words) - length + 1, bool(words)))
    return {tuple(words[start : start + length]) for start in starts}


def brute_force_similar_pairs(sets: list[set], percent: int) -> list[tuple[int, int]]:
    return [
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(enumerate(sets), 2)
        if left and 100 * len(left & right) >= percent * len(left | right)
    ]


def make_near_duplicate_texts(rng: random.Random) -> list[str | None]:
    """Generate near-threshold variants, chains, a large cluster, boilerplate and edge cases."""
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "One  two",
        "one\tTWO",
        "one two three",
        "É",
        "é",
        "a\xa0b",
        "a b",
    ]
    for num_words in (5, 8, 9, 14, 20, 36, 68, 70, 130, 135, 260, 600):
        original = prose(rng, num_words)
        texts += [
            perturb_words(rng, original, rng.randint(0, 1 + num_words // 25))
            for _ in range(9)
        ]
    chain_words = prose(rng, 400).split()
    texts += [" ".join(chain_words[start : start + 64]) for start in range(0, 330, 6)]
    cluster_text = prose(rng, 120)
    boilerplate = prose(rng, 60)
    texts += [perturb_words(rng, cluster_text, rng.randint(0, 5)) for _ in range(150)]
    texts += [f"{boilerplate} {prose(rng, rng.randint(0, 25))}" for _ in range(40)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(("percent", "length"), [(80, 5), (55, 2)])
def test_clusters_match_brute_force(spark, percent, length):
    texts = make_near_duplicate_texts(random.Random(percent))
    shingle_sets = [shingles(text, length) for text in texts]
    labels = compute_component_labels(
        len(texts), brute_force_similar_pairs(shingle_sets, percent)
    )
    clusters_df = cluster_near_duplicates(
        documents(spark, texts), percent, length, tile_shingles=2**14
    )
    assert collect_sorted_rows(clusters_df.drop("digest")) == [
        (doc_id, len(shingle_sets[doc_id]), label, doc_id == label)
        for doc_id, label in enumerate(labels)
    ]


def test_candidates_include_similar_pairs_in_both_directions(spark):
    rng = random.Random(3)
    universe = [rng.getrandbits(64) - 2**63 for _ in range(40)]
    sets = [set(rng.sample(universe[: size + 4], size)) for size in [*range(1, 37)] * 7]
    sets_df = create_literal_df(
        spark, enumerate(map(list, sets)), "set_id long, shingles array<long>"
    )
    entries_df = build_index_entries(sets_df, 80)
    postings_df = entries_df.select(
        "signature", "deleted", col("set_id").alias("other")
    )
    matches_df = select_cheapest_probes(entries_df).join(
        postings_df, ["signature", "deleted"]
    )
    candidates = set(
        collect_sorted_rows(matches_df.select("set_id", "other").distinct())
    )
    pairs = brute_force_similar_pairs(sets, 80)
    assert len(pairs) > 300 and len(candidates) < len(sets) ** 2 / 2
    assert all(pair in candidates and pair[::-1] in candidates for pair in pairs)


@pytest.mark.parametrize("percent", [1, 30, 80, 99, 100])
def test_compatible_sizes_share_band_with_sufficient_distance_bound(percent):
    bands = assign_size_bands(np.arange(200), percent)
    assert (bands.distance < bands.segments).all() and np.bincount(
        bands.owner
    ).max() <= 2
    max_distances = dict(zip(zip(bands.owner, bands.band), bands.distance))
    band_by_size = dict(zip(bands.owner, bands.band))
    for small, large in combinations(range(1, 200), 2):
        min_overlap = -(-percent * (small + large) // (100 + percent))
        if min_overlap <= small:
            bounds = [
                max_distances[size, band_by_size[small]] for size in (small, large)
            ]
            assert min(bounds) >= small + large - 2 * min_overlap


def test_deduplication_keeps_one_unchanged_row_per_cluster(spark):
    rng = random.Random(5)
    text = prose(rng, 50)
    other_text = prose(rng, 50)
    long_text = prose(rng, 60_000)
    at_threshold = ["a b c d e f g h", "a b c d e f g h i"]
    texts = [
        text,
        text,
        text.title(),
        other_text,
        None,
        "",
        long_text,
        f"{long_text} more",
        *at_threshold,
    ]
    docs_df = documents(spark, texts, [4, 4, None, 4, 6, 7, 9, 8, 10, 11])
    docs_df = docs_df.withColumns(
        {"key": lit(1), "row": create_map(lit("kept"), lit(2))}
    )
    deduplicated_df = remove_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected = [
        (4, text),
        (4, other_text),
        (6, None),
        (7, ""),
        (8, f"{long_text} more"),
        (10, at_threshold[0]),
    ]
    assert collect_sorted_rows(deduplicated_df.select("doc_id", "text")) == sorted(
        expected
    )


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(documents(spark, [])).count() == 0


def test_finds_connected_components_in_chain_and_star_graphs(spark):
    chain = random.Random(1).sample(range(40), 40)
    edges = [*zip(chain, chain[1:]), (50, 41), (50, 42), (42, 50), (43, 44)]
    roots = dict(
        collect_sorted_rows(
            find_connected_components(create_literal_df(spark, edges, "a long, b long"))
        )
    )
    assert roots == {**dict.fromkeys(chain, 0), 41: 41, 42: 41, 50: 41, 43: 43, 44: 43}
