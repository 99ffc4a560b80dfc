"""Detect benchmark items in training documents, including lightly edited copies.

The benchmark is a fixed query set. It is broadcast in size-bounded blocks, and each block is
matched in a single scan of the documents, without a shuffle (see `qgrams`).
"""

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    floor,
    isnotnull,
    shiftright,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from meterline.llm.columns import split_batches, sanitize_text
from meterline.llm.qgrams import MatchRule, PassageIndex, normalise_text
from meterline.llm.rows import pack_rows, unpack_rows
from meterline.llm.scratch import stored
from meterline.operators.reshape import union_all
from meterline.operators.running import with_preceding_sum

BLOCK_CHARS = 2**20
DEFAULT_RULE = MatchRule()

_CHUNK_BYTES = 2**20


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = DEFAULT_RULE,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Return one row per matching (`document`, `item_id`), with the best passage's `edits`.

    Matching normalises case and whitespace. Null or empty documents and items never match.
    `document` combines `doc_id` with a text hash to disambiguate null and duplicate ids. Each
    benchmark block holds `block_chars` characters and may exceed that by one item.
    """
    if not 0 <= rule.edit_percent < 100 or not 0 < rule.min_chars <= rule.window_chars:
        raise ValueError(f"{rule} needs fewer edits, or a window of at least min_chars")
    texts = docs.select(
        _document_key().alias("document"), sanitize_text().alias("text")
    )
    id_type = benchmark.schema["item_id"].dataType.simpleString()
    matches = [
        _search_benchmark_block(texts, items, id_type, rule)
        for items in _iter_benchmark_blocks(benchmark, block_chars)
    ]
    return (
        union_all(matches)
        .groupBy("document", "item_id")
        .agg(F.min("edits").alias("edits"))
    )


def with_contamination(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Add or replace the `contaminated`, `leaked_items` (sorted) and `fewest_edits` columns."""
    matches_by_document = matches.groupBy("document").agg(
        sort_array(collect_list("item_id")).alias("items"),
        F.min("edits").alias("edits"),
    )
    return unpack_rows(
        pack_rows(docs, document=_document_key()).join(
            matches_by_document, "document", "left"
        ),
        contaminated=isnotnull("edits"),
        leaked_items=coalesce("items", array()),
        fewest_edits=col("edits"),
    )


def drop_contaminated(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Drop documents matched by `find_contamination`, leaving the other rows unchanged."""
    return unpack_rows(
        pack_rows(docs, document=_document_key()).join(matches, "document", "left_anti")
    )


def _document_key() -> Column:
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_chars: int
) -> Iterator[pa.Table]:
    """Yield benchmark items one block at a time. An empty benchmark yields one empty block."""
    items = benchmark.select("item_id", sanitize_text().alias("text")).distinct()
    items = items.selectExpr(
        "*", "length(text) + 1 AS chars", "xxhash64(item_id, text) AS draw"
    )
    items_with_offsets = stored(
        with_preceding_sum(items, "before", "chars", "draw", shiftright("draw", 56))
    )
    block_col = floor(col("before") / block_chars)
    (max_block_id,) = items_with_offsets.agg(zeroifnull(F.max(block_col))).first()
    for block_id in range(max_block_id + 1):
        yield items_with_offsets.filter(block_col == block_id).select(
            "item_id", "text"
        ).toArrow()


def _search_benchmark_block(
    texts: DataFrame, items: pa.Table, id_type: str, rule: MatchRule
) -> DataFrame:
    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        indexes = list(_build_indexes(items, rule))
        for chunk in split_batches(batches, limit=_CHUNK_BYTES):
            normalised_texts = [
                normalise_text(text) for text in chunk["text"].to_pylist()
            ]
            for index, item_ids in indexes:
                for text_indices, section_indices, edits in index.search(
                    normalised_texts
                ):
                    columns = [
                        chunk["document"].take(text_indices),
                        item_ids.take(section_indices),
                        edits,
                    ]
                    yield pa.record_batch(columns, ["document", "item_id", "edits"])

    document_type = texts.schema["document"].dataType.simpleString()
    return stored(
        texts.mapInArrow(
            search_batches, f"document {document_type}, item_id {id_type}, edits long"
        )
    )


def _build_indexes(
    items: pa.Table, rule: MatchRule
) -> Iterator[tuple[PassageIndex, pa.Array]]:
    """Yield a passage index and its sections' item ids for each required q-gram length."""
    by_gram_length: dict[int, list[tuple[int, str]]] = defaultdict(list)
    for row, item in enumerate(items["text"].to_pylist()):
        for section in rule.sections(item):
            by_gram_length[rule.gram_length(len(section))].append((row, section))
    for q, row_sections in by_gram_length.items():
        rows, sections = zip(*row_sections)
        item_ids = items["item_id"].combine_chunks().take(list(rows))
        yield PassageIndex(sections, rule.edit_percent, q, rule.window_chars), item_ids
