"""Near-duplicate documents by an exact Jaccard self-join on word shingles.

`segment_index` finds the candidates. This module verifies them, on the whole sets of 64-bit shingle
hashes, without ever making a row for each pair:

1. Each set is verified against its most typical candidate, its hub. Those that pass form the hub's
   core, and the others its fringe. A core is connected, so its own pairs need no verification,
   however many near copies it holds.
2. The index is reduced from sets to such groups. A set then visits the groups that its probes
   find, in tiles of bounded size, and each tile returns a spanning forest of its links.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bitwise_not,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftleft,
    struct,
    when,
    xxhash64,
)

from meterline.llm.arrays import (
    to_list_array,
    flatten_lists,
    counts_to_run_ids,
    union_components,
)
from meterline.llm.columns import map_texts
from meterline.llm.components import find_connected_components
from meterline.llm.rows import document_key, pack_rows, text_digest, unpack_rows
from meterline.llm.scratch import stored, materialize_with_metric
from meterline.llm.segment_index import (
    select_cheapest_probes,
    build_index_entries,
    find_candidate_texts,
    text_fingerprint,
)
from meterline.llm.segments import shingle_sets

TILE_SHINGLES = 2**18

# A set weighs at least so much in a tile, which bounds the sets in a tile as well as the shingles.
_MIN_WEIGHT = 1024
_SHINGLES_PER_PRODUCT = 4096


def cluster_near_duplicates(
    docs: DataFrame,
    percent: int = 80,
    words_per_shingle: int = 5,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """One row for each row of `docs`: `doc_id`, `digest`, `n_shingles`, `component_id`, `kept`.

    Two texts link when the shingles that they share are at least `percent` of those that either
    has. `component_id` is the smallest id reachable by links, and that document is `kept`. A null
    text, or one without words, has no shingles and links with nothing. Null ids rank last, and
    texts that share an id are ranked by their `digest`.
    """
    if not 0 < percent <= 100 or words_per_shingle < 1:
        raise ValueError("percent must be from 1 to 100, and a shingle needs a word")
    size = map_texts(lambda texts: shingle_sets(texts, words_per_shingle)[1], "long")
    documents, shingles = materialize_with_metric(
        docs.select(
            document_key().alias("key"),
            text_fingerprint().alias("fingerprint"),
            size.alias("n_shingles"),
        ),
        F.sum("n_shingles"),
    )
    suspects = find_candidate_texts(
        docs, documents, shingles, words_per_shingle, percent
    )
    sets = stored(
        _build_distinct_shingle_sets(docs, stored(suspects), words_per_shingle)
    )
    roots = find_connected_components(
        _find_spanning_links(sets, percent, tile_shingles)
    )
    return _assign_components(
        documents, sets.join(roots.toDF("set_id", "root"), "set_id")
    )


def remove_near_duplicates(docs: DataFrame, **options: int) -> DataFrame:
    """The `kept` rows, unchanged. Of rows that repeat both id and text, one stays."""
    kept = cluster_near_duplicates(docs, **options).filter("kept")
    keyed = pack_rows(docs, key=struct("doc_id", text_digest().alias("digest")))
    keys = kept.select(struct("doc_id", "digest").alias("key"))
    return unpack_rows(keyed.join(keys, "key", "left_semi").dropDuplicates(["key"]))


def _build_distinct_shingle_sets(
    docs: DataFrame, suspects: DataFrame, words_per_shingle: int
) -> DataFrame:
    """One set for all copies of a suspect text, numbered so that the most typical come first."""
    unshared_percent = F.round(100 * (1 - col("shared"))).cast("long")
    shingles = map_texts(
        lambda texts: to_list_array(*shingle_sets(texts, words_per_shingle)),
        "array<long>",
    )
    return (
        docs.select(text_fingerprint().alias("fingerprint"), "text")
        .join(suspects, "fingerprint")
        .groupBy("text")
        .agg(F.max("shared").alias("shared"))
        .select(
            (shiftleft(unshared_percent, 56) + monotonically_increasing_id()).alias(
                "set_id"
            ),
            text_digest().alias("digest"),
            shingles.alias("shingles"),
        )
    )


def _find_spanning_links(
    sets: DataFrame, percent: int, tile_shingles: int
) -> DataFrame:
    """Links that connect exactly the sets which all similar pairs would connect."""
    sets = sets.select("set_id", "shingles")
    entries = stored(build_index_entries(sets, percent))
    probes = stored(select_cheapest_probes(entries))
    members = stored(_group_by_hub(sets, probes, percent))
    groups = members.groupBy("group").agg(F.sum("weight").alias("group_weight"))
    members = stored(members.join(groups, "group"))

    def verify(tile: pa.Table) -> pa.Table:
        return _build_spanning_forest(tile, percent)

    in_tiles = (
        _build_tiles(
            sets,
            members,
            stored(_find_candidate_groups(entries, probes, members)),
            tile_shingles,
        )
        .groupBy("host", "block", "lane")
        .applyInArrow(verify, "set_id long, other long")
    )
    return members.filter(col("group") >= 0).select("set_id", "group").union(in_tiles)


def _meets_jaccard_threshold(overlap, size, other_size, percent: int):
    """The test for a link, in integers. It takes columns as well as arrays."""
    return 100 * overlap >= percent * (size + other_size - overlap)


def _group_by_hub(sets: DataFrame, probes: DataFrame, percent: int) -> DataFrame:
    """Each probing set's `weight` and `group`: its hub's id in a core, else that id inverted."""
    hub = col("hub")
    hubs = probes.groupBy("set_id").agg(F.min("first_set").alias("hub"))
    overlap, size, hub_size = (
        F.size(shingles).cast("long")
        for shingles in (array_intersect("shingles", "of_hub"), "shingles", "of_hub")
    )
    group = when(
        _meets_jaccard_threshold(overlap, size, hub_size, percent), hub
    ).otherwise(bitwise_not(hub))
    return (
        hubs.join(sets, "set_id")
        .join(sets.toDF("hub", "of_hub"), "hub")
        .select("set_id", group, greatest(size, lit(_MIN_WEIGHT)))
        .toDF("set_id", "group", "weight")
    )


def _find_candidate_groups(
    entries: DataFrame, probes: DataFrame, members: DataFrame
) -> DataFrame:
    """Each set beside every `host` group in which it has a candidate still to be verified.

    Both sets of a pair find each other, so only the one from the lighter group makes the visit.
    """
    hosts = members.select("set_id", "group", "group_weight").toDF(
        "set_id", "host", "host_weight"
    )
    directory = entries.join(hosts, "set_id").select(
        "signature", "deleted", "host", "host_weight"
    )
    return (
        probes.join(members, "set_id")
        .join(directory.distinct(), ["signature", "deleted"])
        .filter(
            "(group_weight, group) < (host_weight, host) OR (group = host AND host < 0)"
        )
        .select("set_id", "weight", "host", "host_weight")
        .distinct()
    )


def _build_tiles(
    sets: DataFrame, members: DataFrame, visits: DataFrame, limit: int
) -> DataFrame:
    """Cut each host group into blocks and its guests into lanes; a block meets every lane."""

    def parts(total: str, own_only: Column) -> Column:
        count = ceil(col(total) / limit)
        own = array(pmod(xxhash64("set_id"), count))
        return explode(when(own_only, own).otherwise(sequence(lit(0), count - 1)))

    crowds = visits.groupBy("host", "host_weight").agg(
        F.sum("weight").alias("guest_weight")
    )
    guests = visits.select("set_id", "host", lit(True).alias("guest"))
    return (
        guests.union(members.select("set_id", "group", lit(False)))
        .join(crowds, "host")
        .join(sets, "set_id")
        .withColumn("block", parts("host_weight", ~col("guest")))
        .withColumn("lane", parts("guest_weight", col("guest")))
    )


def _build_spanning_forest(tile: pa.Table, percent: int) -> pa.Table:
    """Verify a tile's guests against its hosts, by products of set-by-shingle matrices."""
    guest = np.asarray(tile["guest"])
    set_ids = np.asarray(tile["set_id"])
    shingles, sizes = flatten_lists(tile["shingles"])
    row = counts_to_run_ids(sizes)
    sizes = sizes.astype(np.int64)
    of_hosts = pc.unique(shingles[~guest[row]])
    on_both_sides = of_hosts.filter(pc.is_in(of_hosts, pa.array(shingles[guest[row]])))
    numbers = np.asarray(pc.index_in(shingles, on_both_sides).fill_null(-1))
    product, column = np.divmod(numbers, _SHINGLES_PER_PRODUCT)

    overlap = np.zeros((guest.sum(), (~guest).sum()), np.int64)
    for current in range(product.max() + 1):
        chosen = product == current
        holds = np.zeros((len(sizes), column[chosen].max() + 1), np.float32)
        holds[row[chosen], column[chosen]] = 1
        overlap += (holds[guest] @ holds[~guest].T).astype(np.int64)

    guests, hosts = np.nonzero(
        _meets_jaccard_threshold(overlap, sizes[guest, None], sizes[~guest], percent)
    )
    rows = np.arange(len(sizes))
    others = set_ids[union_components(rows, rows[guest][guests], rows[~guest][hosts])]
    return pa.table({"set_id": set_ids, "other": others}).filter(set_ids != others)


def _assign_components(documents: DataFrame, linked_sets: DataFrame) -> DataFrame:
    """Give each document the first key among the copies of all texts linked with its own."""
    texts = (
        documents.filter("n_shingles > 0")
        .groupBy("key.digest")
        .agg(F.min("key").alias("own"))
    )
    texts = stored(texts.join(linked_sets.select("digest", "root"), "digest", "left"))
    firsts = texts.groupBy("root").agg(F.min("own").alias("first"))
    linked = texts.join(firsts, "root").select("digest", "first")
    alone = texts.filter(isnull("root")).select("digest", "own")
    first = coalesce("first", "key")
    return (
        documents.withColumn("digest", col("key.digest"))
        .join(linked.union(alone), "digest", "left")
        .select(
            *("key.doc_id", "digest", "n_shingles"),
            first.doc_id.alias("component_id"),
            (first == col("key")).alias("kept"),
        )
    )
