"""Exact substring deduplication across a corpus, using sparse suffix arrays.

A byte is removed if it lies in a window (400 bytes by default) that also occurs elsewhere.

1. Texts are split into segments so that identical windows share an anchor (see `anchors`). Only
   segments with a recurring anchor are fetched, and they are shuffled by anchor.
2. Each task sorts the suffixes that start at the anchors and the reversed prefixes that end there
   (see `suffix_sort`). A window that starts `k` bytes before its anchor is a duplicate if another
   segment matches `k` bytes of its reversed prefix and the remaining bytes of its suffix.
3. Hot anchors are salted into several groups. Each group forwards its distinct segments to another
   pass, where longer anchors separate them. Once the anchor spans the whole window, each group
   forwards a single segment, which guarantees termination.
"""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    inline,
    length,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from meterline.llm.anchors import TextSegmenter
from meterline.llm.arrays import (
    flatten_texts,
    counts_to_run_ids,
    find_run_offsets,
    slice_by_size,
    rebatch_by_key,
)
from meterline.llm.rows import evaluate_once, pack_rows, text_digest, unpack_rows
from meterline.llm.scratch import stored, materialize_with_metric
from meterline.llm.suffix_sort import sort_suffixes
from meterline.operators.reshape import union_all

WINDOW_BYTES = 400
GROUP_BYTES = 3 * 2**20

_SORT_BYTES = 2 * 2**20
_NARROWING_FACTOR = 16


def with_repeats_removed(
    docs: DataFrame, window: int = WINDOW_BYTES, group_bytes: int = GROUP_BYTES
) -> DataFrame:
    """Add or replace `removed_spans`, `kept_bytes` and `kept_text` for each row's `text`.

    Texts are processed as UTF-8 bytes, with null treated as empty. Every occurrence of a repeated
    `window` is removed, including overlapping occurrences and those within a single text. Each row
    is a separate document, so duplicate rows count as repeats. `removed_spans` lists the maximal
    removed byte ranges as `start` (zero-based) and `end` (exclusive). Removal may split a
    character; `kept_text` is `kept_bytes` with invalid UTF-8 sequences replaced.
    `group_bytes` is the approximate maximum that one task sorts at a time.
    """
    if not 0 < 8 * window <= group_bytes <= GROUP_BYTES:
        raise ValueError(f"group_bytes must be from eight windows to {GROUP_BYTES}")
    content = coalesce("text", lit("")).cast("binary")
    distinct_texts = stored(
        docs.filter(octet_length("text") >= window)
        .groupBy("text")
        .count()
        .select(
            monotonically_increasing_id().alias("text_id"),
            lit(0).cast("long").alias("start"),
            content.alias("bytes"),
            text_digest().alias("digest"),
            when(col("count") > 1, octet_length("text")).alias("end"),
        )
    )
    full_text_spans = distinct_texts.select("text_id", "start", "end").dropna()
    spans = _merge_overlapping_spans(
        union_all(
            [
                full_text_spans,
                *_find_repeated_spans(distinct_texts, window, group_bytes),
            ]
        )
    )
    spans_by_digest = spans.join(distinct_texts.select("text_id", "digest"), "text_id")

    rows = pack_rows(docs, digest=text_digest()).join(spans_by_digest, "digest", "left")
    rows = rows.select("row", "row.text", coalesce("spans", array()).alias("spans"))
    return unpack_rows(
        rows.withColumn("kept", evaluate_once(content, _remove_spans)),
        removed_spans=col("spans"),
        kept_bytes=col("kept").cast("binary"),
        kept_text=make_valid_utf8("kept"),
    )


def _find_repeated_spans(
    substrings: DataFrame, window: int, group_bytes: int
) -> Iterator[DataFrame]:
    """Yield DataFrames of `text_id`, `start` and `end` that together cover all repeated windows."""
    max_lead = window * 2 // 3
    for seed in count():
        substrings = substrings.select("text_id", "start", "bytes")
        segments = stored(
            _split_into_segments(substrings, window, window - max_lead, seed)
        )
        yield segments.filter("repeated > 0").selectExpr(
            "text_id", "start", "start + repeated AS end"
        )

        candidates = _fetch_recurring_segments(
            segments, substrings, group_bytes // (2 * window)
        )
        results, pending_count = materialize_with_metric(
            _sort_and_find_repeats(candidates, window), F.count("bytes")
        )
        yield results.selectExpr(
            "text_id", "start + first AS start", "start + end AS end"
        ).dropna()
        if not pending_count:
            return
        substrings = results.dropna(subset="bytes")
        max_lead = max_lead // (_NARROWING_FACTOR + 1)


def _split_into_segments(
    substrings: DataFrame, window: int, anchor_bytes: int, seed: int
) -> DataFrame:
    """Split substrings into segments, omitting the bytes. `source` is the substring's offset."""

    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segmenter = TextSegmenter(window, anchor_bytes, seed)
        for batch in batches:
            chunks = segmenter.cut(*flatten_texts(batch["bytes"]))
            segments = pa.concat_batches(
                [pa.record_batch(chunk._asdict()) for chunk in chunks]
            )
            sources = batch.select(["text_id", "start"]).take(segments["text"])
            names = ["text_id", "source", *segments.schema.names[1:]]
            yield pa.record_batch([*sources.columns, *segments.columns[1:]], names)

    columns = ("text_id", "source", "start", "size", "anchor", "lead", "repeated")
    segments = substrings.mapInArrow(
        segment_batches, ", ".join(f"{name} long" for name in columns)
    )
    return segments.withColumn("start", col("source") + col("start"))


def _fetch_recurring_segments(
    segments: DataFrame, substrings: DataFrame, segments_per_group: int
) -> DataFrame:
    """Return the segments whose anchor recurs, with their bytes and salted sort `group`."""
    num_salts = ceil(col("count") / segments_per_group)
    group = xxhash64("anchor", pmod(xxhash64("text_id", "start", "anchor"), num_salts))
    segment_info = struct(
        "start", "size", "lead", group.alias("group"), (num_salts > 1).alias("crowded")
    )
    segments_by_source = (
        segments.join(segments.groupBy("anchor").count().filter("count > 1"), "anchor")
        .groupBy("text_id", "source")
        .agg(collect_list(segment_info).alias("wanted"))
    )

    def extract_segments(source_bytes: Column) -> Column:
        return transform(
            "wanted",
            lambda segment: segment.withField(
                "bytes",
                substring(
                    source_bytes, segment.start - col("source") + 1, segment.size
                ),
            ),
        )

    with_bytes = segments_by_source.join(
        substrings.toDF("text_id", "source", "whole"), ["text_id", "source"]
    )
    return with_bytes.select(
        "text_id", inline(evaluate_once(col("whole"), extract_segments))
    )


def _sort_and_find_repeats(candidates: DataFrame, window: int) -> DataFrame:
    """Return each segment's repeated span (`first`, `end`), and `bytes` if it needs another pass."""

    def find_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "group"):
            group_offsets = find_run_offsets(np.asarray(batch["group"]))
            group_sizes = np.add.reduceat(np.asarray(batch["size"]), group_offsets[:-1])
            for chunk in slice_by_size(group_sizes, _SORT_BYTES):
                yield _find_repeats_in_batch(
                    batch[group_offsets[chunk.start] : group_offsets[chunk.stop]],
                    window,
                )

    return (
        candidates.repartition("group")
        .sortWithinPartitions("group")
        .mapInArrow(
            find_repeats, "text_id long, start long, first long, end long, bytes binary"
        )
    )


def _find_repeats_in_batch(segments: pa.RecordBatch, window: int) -> pa.RecordBatch:
    data, offsets = flatten_texts(segments["bytes"])
    group_offsets = find_run_offsets(np.asarray(segments["group"]))
    lead = np.asarray(segments["lead"])
    anchors = offsets[:-1] + lead
    forward = sort_suffixes(data, anchors, offsets[1:] - anchors, group_offsets)
    backward = sort_suffixes(data[::-1], len(data) - anchors, lead, group_offsets)

    # Every window in a segment contains its anchor, so repeated windows form one contiguous span.
    span_start, span_end = np.zeros((2, len(segments)), np.int64)
    for prefix_len in range(lead.max() + 1):
        window_keys = forward.classes(window - prefix_len) << 32 | backward.classes(
            prefix_len
        )
        order = np.argsort(window_keys, kind="stable")
        run_lengths = np.diff(find_run_offsets(window_keys[order]))
        duplicates = order[np.repeat(run_lengths > 1, run_lengths)]
        span_start[duplicates] = lead[duplicates] - prefix_len
        span_end[duplicates] = np.maximum(
            span_end[duplicates], span_start[duplicates] + window
        )

    needs_next_pass = np.zeros(len(segments), bool)
    salted_rows = np.flatnonzero(segments["crowded"])
    content_ids = np.asarray(
        segments["bytes"].take(salted_rows).dictionary_encode().indices
    )
    dedup_keys = (
        counts_to_run_ids(np.diff(group_offsets))[salted_rows] << 32 | content_ids
    )
    needs_next_pass[salted_rows[np.unique(dedup_keys, return_index=True)[1]]] = True
    result = {
        "text_id": segments["text_id"],
        "start": segments["start"],
        "first": span_start,
        "end": pa.array(span_end, mask=span_end == 0),
        "bytes": segments["bytes"].take(
            pa.array(np.arange(len(segments)), mask=~needs_next_pass)
        ),
    }
    return pa.record_batch(result).filter(needs_next_pass | (span_end > 0))


def _merge_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping spans into one sorted `spans` array per `text_id`."""
    span_window = Window.partitionBy("text_id").orderBy("start", "end")
    preceding_max_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("opens", col("start") > preceding_max_end)
        .withColumn("run", count_if("opens").over(span_window))
        .groupBy("text_id", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("text_id")
        .agg(sort_array(collect_list(struct("start", "end"))).alias("spans"))
    )


def _remove_spans(content: Column) -> Column:
    """Concatenate the bytes outside `spans` into a string, which may not be valid UTF-8."""
    gaps = zip_with(
        array_prepend("spans.end", lit(0)),
        array_append("spans.start", length(content)),
        lambda start, end: substring(content, start + 1, end - start).cast("string"),
    )
    return concat_ws("", gaps)
