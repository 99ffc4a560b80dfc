"""Tests for benchmark contamination detection, checked against brute-force edit distances."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from meterline.llm.decontamination import (
    find_contamination,
    with_contamination,
    drop_contaminated,
)
from meterline.llm.qgrams import MatchRule, PassageIndex, gram_length, normalise_text
from meterline.sources.literals import create_literal_df
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, prose


def benchmark(spark, items: list):
    return create_literal_df(spark, enumerate(items), "item_id long, text string")


def fewest_edits(passage: str, text: str) -> int:
    """Return the minimum edit distance between `passage` and any substring of `text`."""
    positions = np.arange(len(text) + 1)
    text_chars = np.array([*map(ord, text)])
    costs = np.zeros(len(text) + 1, int)
    for char in passage:
        diagonal = costs[:-1] + (text_chars != ord(char))
        costs = np.append(costs[0] + 1, np.minimum(diagonal, costs[1:] + 1))
        costs = np.minimum.accumulate(costs - positions) + positions
    return costs.min()


def min_passage_edit_distance(
    item: str, text: str, window: int = 80, percent: int = 10
) -> int | None:
    """Return the best match's edit distance over all passage offsets and lengths, or None."""
    positions = np.arange(len(text) + 1)
    text_chars = np.array([*map(ord, text)])
    item_chars = np.array([*map(ord, item)])
    window = min(window, len(item))
    starts = np.arange(len(item) - window + 1)
    match_distances = []
    costs = np.zeros((len(starts), len(text) + 1), int)
    for length in range(1, len(item) + 1):
        diagonal = costs[:, :-1] + (text_chars != item_chars[starts + length - 1, None])
        costs = np.hstack([costs[:, :1] + 1, np.minimum(diagonal, costs[:, 1:] + 1)])
        costs = np.minimum.accumulate(costs - positions, axis=1) + positions
        edits = costs.min(axis=1)
        max_lengths = len(item) - starts
        if length >= window:
            match_distances += edits[edits <= length * percent // 100].tolist()
        can_match = (length < max_lengths) & (edits <= max_lengths * percent // 100)
        starts = starts[can_match]
        costs = costs[can_match]
    return min(match_distances, default=None)


def add_typos(rng: random.Random, text: str, edits: int) -> str:
    # Deliberately corrupted for the test.
    for _ in range(edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "q", f"q{text[pos]}"]) + text[pos + 1 :]
    return text


def test_finds_only_matches_within_edit_budget(spark):
    rng, rule = random.Random(1), MatchRule()
    items = [prose(rng, num_words) for num_words in (2, 4, 6, 10, 15, 25, 30, 70)] + [
        None,
        "",
    ]
    texts = EDGE_CASE_TEXTS + [prose(rng, 200) for _ in range(5)] + [items[7][150:]]
    for item in items[:8]:
        texts += [item.upper().replace(" ", " \n"), item[2:], item[:-2]]
        for typo_rate in (0.05, 0.1, 0.12, 0.2):
            corrupted = add_typos(rng, item, round(typo_rate * len(item)))
            texts.append(f"{prose(rng, 20)} {corrupted} {prose(rng, 20)}")

    expected = {}
    for doc_id, text in enumerate(texts):
        for item_id, item in enumerate(items):
            if len(normalised := normalise_text(item)) >= rule.min_chars:
                if (
                    edits := min_passage_edit_distance(normalised, normalise_text(text))
                ) is not None:
                    expected[doc_id, item_id] = edits
    matches_df = find_contamination(
        documents(spark, texts), benchmark(spark, items), block_chars=500
    )
    actual = collect_sorted_rows(
        matches_df.select("document.doc_id", "item_id", "edits")
    )
    assert actual == [(*pair, edits) for pair, edits in sorted(expected.items())]
    assert 30 < len(actual) < 50


@settings(deadline=None, max_examples=150, database=None)
@given(
    passages=st.lists(st.text("ab", min_size=8, max_size=20), min_size=1, max_size=3),
    texts=st.lists(st.text("ab", max_size=60), min_size=1, max_size=4),
    percent=st.sampled_from([0, 10, 20, 40]),
)
def test_qgram_search_matches_brute_force(passages, texts, percent):
    q = min(gram_length(len(passage), percent) for passage in passages)
    actual = {}
    for matches in PassageIndex(passages, percent, q).search(texts):
        for doc_id, passage_id, edits in zip(*matches):
            actual[doc_id, passage_id] = min(
                edits, actual.get((doc_id, passage_id), edits)
            )
    assert actual == {
        (doc_id, passage_id): edits
        for doc_id, text in enumerate(texts)
        for passage_id, passage in enumerate(passages)
        if (edits := fewest_edits(passage, text)) <= len(passage) * percent // 100
    }


@settings(deadline=None, max_examples=300, database=None)
@given(
    items=st.lists(st.text("abc", min_size=8, max_size=50), min_size=1, max_size=3),
    texts=st.lists(st.text("abc", max_size=60), min_size=1, max_size=3),
    percent=st.sampled_from([0, 10, 20, 40]),
    window=st.integers(8, 20),
    seed=st.integers(),
)
def test_windowed_search_matches_brute_force(items, texts, percent, window, seed):
    texts = texts + [add_typos(random.Random(seed), item[2:], 3) for item in items]
    q = min(MatchRule(percent, window).gram_length(len(item)) for item in items)
    actual = {}
    for matches in PassageIndex(items, percent, q, window).search(texts):
        for doc_id, item_id, edits in zip(*matches):
            actual[doc_id, item_id] = min(edits, actual.get((doc_id, item_id), edits))
    assert actual == {
        (doc_id, item_id): edits
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (edits := min_passage_edit_distance(item, text, window, percent)) is not None
    }


def test_finds_excerpts_at_every_offset_of_short_and_long_items(spark):
    rng = random.Random(3)
    items = [prose(rng, 300).replace(" ", "-")[:length] for length in (110, 394, 1200)]
    excerpt_starts = [
        (item_id, pos)
        for item_id, item in enumerate(items)
        for pos in range(len(item) - 79)
    ]
    texts = [
        f"before {items[item_id][pos : pos + 80]} after"
        for item_id, pos in excerpt_starts
    ]
    matches_df = find_contamination(
        documents(spark, [*texts, items[1][100:171]]), benchmark(spark, items)
    )
    actual = collect_sorted_rows(
        matches_df.select("document.doc_id", "item_id", "edits")
    )
    assert sorted(actual) == [
        (doc_id, item_id, 0) for doc_id, (item_id, _) in enumerate(excerpt_starts)
    ]


def test_edit_budget_scales_with_excerpt_length(spark):
    item = prose(random.Random(4), 200).replace(" ", "-")
    # Deliberately corrupted so that every 80-character window contains all the edits.
    texts = [
        item[340:385] + "#" * edits + item[385 + edits : 440] for edits in (10, 11)
    ]
    matches_df = find_contamination(documents(spark, texts), benchmark(spark, [item]))
    assert collect_sorted_rows(matches_df.select("document.doc_id", "edits")) == [
        (0, 10)
    ]


def test_finds_contamination_at_end_of_long_text_with_duplicate_and_null_ids(spark):
    rng = random.Random(2)
    item = prose(rng, 25)
    long_text = prose(rng, 200_000)
    docs_df = documents(
        spark, [long_text + item, "clean", item, item, None], [1, 1, None, None, None]
    )
    docs_df = docs_df.withColumns(
        {"document": lit("mine"), "contaminated": lit("mine")}
    )
    matches_df = find_contamination(docs_df, benchmark(spark, [item, item]))
    flagged = with_contamination(docs_df, matches_df).filter("contaminated").collect()
    assert [(row.document, row.leaked_items, row.fewest_edits) for row in flagged] == [
        ("mine", [0, 1], 0)
    ] * 3
    expected = [(1, "clean", "mine", "mine"), (None, None, "mine", "mine")]
    assert collect_sorted_rows(drop_contaminated(docs_df, matches_df)) == expected


@pytest.mark.parametrize(("texts", "items"), [([], ["x" * 30]), (["x" * 30], [])])
def test_empty_corpus_or_benchmark_drops_no_rows(spark, texts, items):
    docs_df = documents(spark, texts)
    assert drop_contaminated(
        docs_df, find_contamination(docs_df, benchmark(spark, items))
    ).count() == len(texts)
