"""Tests for repeated substring removal, checked against brute-force sliding window counts."""

import random
from collections import Counter
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from meterline.llm.repeats import GROUP_BYTES, with_repeats_removed
from meterline.llm.suffix_sort import MODULUS, sort_suffixes
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, prose, perturb_words


def brute_force_repeats(
    texts: list[str | None], window: int
) -> list[tuple[list, bytes]]:
    encoded_texts = [(text or "").encode() for text in texts]
    ngrams = [
        [raw[pos : pos + window] for pos in range(len(raw) - window + 1)]
        for raw in encoded_texts
    ]
    counts = Counter(ngram for doc_ngrams in ngrams for ngram in doc_ngrams)
    results = []
    for data, doc_ngrams in zip(encoded_texts, ngrams):
        repeat_mask = np.zeros(len(data), bool)
        for pos, ngram in enumerate(doc_ngrams):
            repeat_mask[pos : pos + window] |= counts[ngram] > 1
        runs = [
            list(run)
            for is_repeat, run in groupby(range(len(data)), repeat_mask.__getitem__)
            if is_repeat
        ]
        kept_bytes = np.frombuffer(data, np.uint8)[~repeat_mask].tobytes()
        results.append(([(run[0], run[-1] + 1) for run in runs], kept_bytes))
    return results


def assert_matches_brute_force(spark, texts, window, group_bytes=GROUP_BYTES):
    cleaned_df = with_repeats_removed(
        documents(spark, texts), window, group_bytes
    ).orderBy("doc_id")
    actual = [
        ([*map(tuple, row.removed_spans)], row.kept_bytes)
        for row in cleaned_df.collect()
    ]
    assert actual == brute_force_repeats(texts, window)


def test_removes_shared_periodic_and_overlapping_repeats(spark):
    rng = random.Random(1)
    passage = prose(rng, 150)
    long_text = prose(rng, 25_000)
    full_window, too_short = (rng.randbytes(200).hex()[:size] for size in (400, 399))
    texts = [
        *EDGE_CASE_TEXTS,
        "y" * 400,
        "z" * 401,
        f"<{'der ' * 300}>",
        f"[{'é' * 150}]",
        too_short,
        too_short,
    ]
    texts += [
        f"A{full_window}B",
        f"C{full_window}D",
        f"E{too_short}F",
        long_text,
        perturb_words(rng, long_text, 300),
    ]
    texts += [
        f"{prose(rng, 20)}{passage[rng.randrange(500) :][:600]}" for _ in range(30)
    ]
    texts += [prose(rng, 80)] * 3 + [prose(rng, 30) * 4, f"{prose(rng, 70)}|" * 2]
    assert_matches_brute_force(spark, texts, 400)


def test_finds_all_repeats_with_skewed_anchors(spark):
    rng = random.Random(2)

    def make_noise() -> str:
        return "".join(rng.choices("ab", k=rng.randrange(30)))

    boilerplate = [
        "a notice that very many texts hold",
        "a longer notice that overfills a whole window",
    ]
    texts = [
        f"{make_noise()}{rng.choice(boilerplate)}{make_noise()}" for _ in range(150)
    ]
    assert_matches_brute_force(spark, texts, 42, group_bytes=1000)


def test_preserves_input_columns_and_replaces_split_utf8_characters(spark):
    docs_df = documents(
        spark, ["0123456789é", "0123456789è", "twice the same"], [None, 1, 1]
    )
    docs_df = docs_df.union(docs_df.filter("text LIKE 'twice%'")).withColumns(
        {"spans": lit("mine"), "Kept_Text": lit(0)}
    )
    cleaned_df = with_repeats_removed(docs_df, window=8)
    assert cleaned_df.columns == [
        *docs_df.columns[:3],
        "removed_spans",
        "kept_bytes",
        "kept_text",
    ]
    actual = Counter(
        (row.doc_id, row.spans, row.kept_text) for row in cleaned_df.collect()
    )
    assert actual == {(None, "mine", "�"): 1, (1, "mine", "�"): 1, (1, "mine", ""): 2}


def test_empty_input_returns_no_rows(spark):
    assert_matches_brute_force(spark, [], 400)


@pytest.mark.parametrize("modulus", [MODULUS, 251])
@settings(deadline=None, max_examples=60, database=None)
@given(text=st.text("ab\x00", min_size=2, max_size=24))
def test_sorts_suffixes_despite_hash_collisions(modulus, text):
    data, midpoint = text.encode(), len(text) // 2
    starts = np.arange(len(data))
    group_offsets = np.array([0, midpoint, len(data)])
    lengths = len(data) - starts
    result = sort_suffixes(
        np.frombuffer(data, np.uint8), starts, lengths, group_offsets, modulus
    )
    expected_order = sorted(starts, key=lambda start: (start >= midpoint, data[start:]))
    assert list(result.order) == expected_order
    assert list(result.common) == [
        (
            -1
            if rank in group_offsets
            else len(commonprefix([data[expected_order[rank - 1] :], data[start:]]))
        )
        for rank, start in enumerate(expected_order)
    ]
