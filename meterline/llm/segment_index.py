"""Finding the candidates of a Jaccard join by the pigeonhole principle (Deng et al., 2015).

Two similar sets differ by at most `distance` shingles. Give each segment of a set an allowance of
0, 1 or 2, with `distance + 1` in total: some segment must then differ by less than its allowance.
An allowance of 1 finds the sets with an equal segment, and 2 also those that differ in it by one
shingle, through the index of one-shingle deletions. Any allocation finds every partner, so each
set takes the one with the shortest index lists, and boilerplate is never probed without need.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count_if,
    dense_rank,
    desc,
    inline,
    least,
    lit,
    shiftleft,
    when,
    xxhash64,
)

from meterline.llm.arrays import (
    to_list_array,
    to_struct_array,
    flatten_lists,
    find_run_offsets,
    slice_by_size,
    rebatch_by_key,
)
from meterline.llm.columns import split_batches, sanitize_text
from meterline.llm.segments import Segments, assign_size_bands, shingle_sets
from meterline.operators.reshape import explode_records
from meterline.session import get_shuffle_partitions

_CHUNK_BYTES = 4 * 2**20
_CHUNK_SHINGLES = 2**17
_SHINGLES_PER_BUCKET = 2**20
_COMMON_SEGMENT_THRESHOLD = 8
_SENTINEL_SLOT = 0


def text_fingerprint() -> Column:
    """An even number for each text. A collision only lets a text through the screening."""
    return shiftleft(xxhash64("text"), 1)


def find_candidate_texts(
    docs: DataFrame,
    sizes: DataFrame,
    shingles: int,
    words_per_shingle: int,
    percent: int,
) -> DataFrame:
    """The `fingerprint` of each text that may have a partner, and its `shared` part of segments.

    A set with `distance + 1` segments that no other text has can put its whole allowance on
    them. It has no partner, and need not be indexed; that settles most of a corpus. `sizes` holds
    the `fingerprint` and `n_shingles` of the texts, and `shingles` is about their sum.
    """
    tasks = get_shuffle_partitions(docs.sparkSession)
    buckets = tasks * (shingles // (tasks * _SHINGLES_PER_BUCKET) + 1)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, limit=_CHUNK_BYTES):
            fingerprints, first = np.unique(
                np.asarray(chunk["fingerprint"]), return_index=True
            )
            cut = Segments(
                *shingle_sets(chunk["text"].take(first), words_per_shingle), percent
            )
            slots = fingerprints[cut.places.owner] + cut.places.band % 2
            yield _pack_into_buckets(
                cut.wholes.value, slots[cut.wholes.placement], buckets
            )

    @arrow_udf("array<struct<band: long, segments: long, distance: long>>")
    def placements(n_shingles: pa.Array) -> pa.Array:
        places = assign_size_bands(np.asarray(n_shingles), percent)._asdict()
        per_set = np.bincount(places.pop("owner"), minlength=len(n_shingles))
        return to_list_array(to_struct_array(**places), per_set)

    shared = (
        docs.select(
            text_fingerprint().alias("fingerprint"), sanitize_text().alias("text")
        )
        .mapInArrow(deal, "bucket int, signatures array<int>, slots array<long>")
        .repartitionById(tasks, "bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(_find_shared_segment_slots, "slot long")
        .groupBy("slot")
        .count()
    )
    return (
        sizes.select("fingerprint", inline(placements("n_shingles")))
        .withColumn("slot", col("fingerprint") + col("band") % 2)
        .join(shared, "slot")
        .filter(col("segments") - col("count") <= col("distance"))
        .groupBy("fingerprint")
        .agg(least(F.max(col("count") / col("segments")), lit(1)).alias("shared"))
    )


def _pack_into_buckets(
    signatures: np.ndarray, slots: np.ndarray, buckets: int
) -> pa.RecordBatch:
    """Pack a chunk's segments into one row per bucket, each as 32 bits and its set's slot.

    A segment that is common here is known to be shared. One entry says so under its signature,
    and its holders go by a salted one, so no bucket gets all the holders of a hot segment.
    """
    order = np.argsort(signatures)
    signatures = signatures[order]
    slots = slots[order]
    runs = find_run_offsets(signatures)
    common = np.diff(runs) >= _COMMON_SEGMENT_THRESHOLD
    witnesses = signatures[runs[:-1][common]]
    signatures[np.repeat(common, np.diff(runs))] ^= slots.view(np.uint64).sum()
    signatures = np.append(signatures, witnesses)
    slots = np.append(slots, np.full(len(witnesses), _SENTINEL_SLOT))

    bucket = ((signatures >> 32) * np.uint64(buckets) >> 32).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    rows = find_run_offsets(bucket[order])
    return pa.record_batch(
        {
            "bucket": bucket[order[rows[:-1]]],
            "signatures": to_list_array(
                signatures[order].astype(np.int32), np.diff(rows)
            ),
            "slots": to_list_array(slots[order], np.diff(rows)),
        }
    )


def _find_shared_segment_slots(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "bucket"):
        rows = find_run_offsets(np.asarray(batch["bucket"]))
        for bucket in map(batch.slice, rows, np.diff(rows)):
            signatures, slots = (
                flatten_lists(bucket[name])[0] for name in ("signatures", "slots")
            )
            numbered = np.sort(
                signatures.astype(np.int64) << 32 | np.arange(len(slots))
            )
            slots = slots[numbered.astype(np.uint32)]
            runs = find_run_offsets(numbered >> 32)
            several = np.minimum.reduceat(slots, runs[:-1]) < np.maximum.reduceat(
                slots, runs[:-1]
            )
            yield pa.record_batch({"slot": slots[np.repeat(several, np.diff(runs))]})


def build_index_entries(sets: DataFrame, percent: int) -> DataFrame:
    """The segments and one-shingle deletions of the sets, where another entry can match them.

    Each entry comes with the numbers of `wholes` and `deletions` under its `signature`, the
    `first_set` among those, and the allowance that its set has to `spare` in the band.
    """

    def entries_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slice_by_size(
                flatten_lists(batch["shingles"])[1], _CHUNK_SHINGLES
            ):
                cut = Segments(*flatten_lists(batch["shingles"][part]), percent)
                spare = 2 * cut.places.segments - (cut.places.distance + 1)
                set_ids = np.asarray(batch["set_id"][part])[cut.places.owner]
                for deleted, found in ((False, cut.wholes), (True, cut.deletions())):
                    yield pa.record_batch(
                        {
                            "set_id": set_ids[found.placement],
                            "band": cut.places.band[found.placement],
                            "spare": spare[found.placement],
                            "segment": found.segment,
                            "signature": found.value.view(np.int64),
                            "deleted": np.full(len(found.value), deleted),
                        }
                    )

    entries = sets.select("set_id", "shingles").mapInArrow(
        entries_of,
        "set_id long, band long, spare long, segment long, signature long, deleted boolean",
    )
    lists = entries.groupBy("signature").agg(
        count_if(~col("deleted")).alias("wholes"),
        count_if("deleted").alias("deletions"),
        F.min("set_id").alias("first_set"),
    )
    return entries.join(
        lists.filter("wholes > 0 AND wholes + deletions > 1"), "signature"
    )


def select_cheapest_probes(entries: DataFrame) -> DataFrame:
    """For each `set_id`, the index lists (`signature`, `deleted`) that hold all of its partners.

    A segment's two units of allowance cost the lengths of the lists that they open. Each set gives
    up its dearest units, as many as it can spare, and a second unit always before the first.
    """
    deleted = col("deleted")
    wholes = col("wholes")
    lookups = entries.select(
        *("set_id", "band", "spare", "segment", "signature", "first_set"),
        explode_records(
            [
                {
                    "deleted": lit(False),
                    "unit": when(deleted, 2).otherwise(1),
                    "length": when(deleted, wholes).otherwise(wholes - 1),
                },
                {
                    "deleted": lit(True),
                    "unit": when(~deleted, 2),
                    "length": col("deletions"),
                },
            ]
        ),
    )
    cost = F.sum("length").over(
        Window.partitionBy("set_id", "band", "segment").orderBy("unit")
    )
    dearest_first = Window.partitionBy("set_id", "band").orderBy(
        desc("cost"), "segment", desc("unit")
    )
    return (
        lookups.dropna(subset="unit")
        .repartition("set_id", "band")
        .withColumn("cost", cost)
        .withColumn("rank", dense_rank().over(dearest_first))
        .filter("rank > spare AND length > 0")
        .select("set_id", "signature", "deleted", "first_set")
    )
