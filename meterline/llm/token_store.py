"""Write a corpus as raw token ids with a keyed index, and read it back (see `token_files`).

Each task encodes one range partition of the documents and streams it into a shard. Only the keys
and locations are then shuffled, to tasks that each build one index partition. Tasks are idempotent:
a retry overwrites its own file with identical content. The manifest is written after all finish.
"""

from collections.abc import Iterator, Sequence
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    conv,
    input_file_block_start,
    input_file_name,
    length,
    md5,
    monotonically_increasing_id,
    shiftleft,
    struct,
    unhex,
)

from meterline.llm.arrays import (
    to_binary_array,
    flatten_texts,
    counts_to_offsets,
    find_run_offsets,
    slice_by_size,
    rebatch_by_key,
)
from meterline.llm.columns import split_batches, sanitize_text
from meterline.llm.encoding import Encoder
from meterline.llm.perfect_hash import KEY_DTYPE
from meterline.llm.scratch import stored
from meterline.llm.token_files import (
    LOCATION_FIELDS,
    Manifest,
    TokenFiles,
    read_values,
    shard_file_name,
)
from meterline.operators.numbering import with_copy_numbers
from meterline.session import get_shuffle_partitions
from meterline.sources import folders

KEYS_PER_INDEX_FILE = 2**20

_ENCODE_BYTES = 2**20
_READ_TOKENS = 2**20
_OFFSET_BITS = 42
_LOCATION_SCHEMA = "shard int, offset long, length int"


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    eos_id: int,
    order_by: Sequence[Column | str] = ("doc_id",),
) -> Manifest:
    """Tokenize each row's full `text`, append `eos_id`, and write in ascending `order_by` order.

    `path` must be a new or empty directory on shared storage. One shard is written per shuffle
    partition, and token ids are stored as uint16 if they all fit. Null text is treated as empty,
    and a special token's string in a text is encoded as that token's id. Nulls sort first, and
    ties are broken by `doc_id` and then text. Rows with a duplicate or null `doc_id` are all
    written, with a 0-based `copy` index. Rows that tie on `order_by` go to the same shard, so add
    a sort column if ties are frequent enough to cause skew.
    """
    spark = docs.sparkSession
    if folders.list_child_names(spark, path):
        raise FileExistsError(f"{path} is not empty")
    files = _files(spark, path)
    num_shards = get_shuffle_partitions(spark)
    encoder = Encoder.from_file(tokenizer_path)
    id_dtype = "<u2" if max(len(encoder.token_bytes) - 1, eos_id) < 2**16 else "<u4"
    # The vocabulary does not grow with the data. Broadcast it so each worker loads it once.
    encoder_broadcast = spark.sparkContext.broadcast(tuple(encoder))

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        tokens_written = 0
        with files.create(shard_file_name(shard)) as stream:
            for chunk in split_batches(batches, limit=_ENCODE_BYTES):
                ids, offsets = Encoder(*encoder_broadcast.value).encode(chunk["text"])
                stream.write(np.insert(ids.astype(id_dtype), offsets[1:], eos_id))
                lengths = (np.diff(offsets) + 1).astype(np.int32)
                *starts, tokens_written = tokens_written + counts_to_offsets(lengths)
                location = [np.full(len(chunk), shard, np.int32), starts, lengths]
                yield pa.record_batch(
                    [chunk["doc_id"], *location], ["doc_id", *LOCATION_FIELDS]
                )

    locations = stored(
        docs.select(
            struct(*order_by).alias("rank"), "doc_id", sanitize_text().alias("text")
        )
        .repartitionByRange(num_shards, "rank")
        .sortWithinPartitions("rank", "doc_id", "text")
        .drop("rank")
        .mapInArrow(write_shard, f"{_schema_ddl(docs, 'doc_id')}, {_LOCATION_SCHEMA}")
    )
    totals = locations.groupBy("shard").agg(F.sum("length"), F.count("*")).collect()
    num_parts = max(
        num_shards, sum(count for *_, count in totals) // KEYS_PER_INDEX_FILE + 1
    )
    keyed = stored(_with_copy_index(locations))
    keyed.select("doc_id", "copy").write.parquet(f"{path}/keys")

    def write_index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, keys, rows in _iter_index_parts(batches):
            files.write_index(part, keys, rows)
            yield pa.record_batch({"part": [part], "size": [len(keys)]})

    sizes = (
        _repartition_by_index_part(keyed, num_parts)
        .mapInArrow(write_index, "part long, size long")
        .collect()
    )
    manifest = Manifest(
        id_dtype, _to_dense_list(totals, num_shards), _to_dense_list(sizes, num_parts)
    )
    files.write_manifest(manifest)
    return manifest


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's `doc_id`, `copy`, `shard`, `ids` and `start` (its global token offset).

    Each key is looked up in the index, and its token ids are read from that location. `ids` is a
    binary column of little-endian uint32 values, regardless of the dtype on disk.
    """
    files = _files(spark, path)
    id_dtype, shard_sizes, index_sizes = files.read_manifest()
    keys = spark.read.parquet(f"{path}/keys")
    shard_starts = counts_to_offsets(np.array(shard_sizes))

    def lookup_locations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, digests, rows in _iter_index_parts(batches):
            entries = files.look_up_all(part, index_sizes[part], digests)
            location = {name: entries[name] for name in LOCATION_FIELDS}
            yield pa.record_batch(
                {"doc_id": rows["doc_id"], "copy": rows["copy"], **location}
            )

    def read_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, rows in _iter_key_runs(batches, "shard"):
            offsets = np.asarray(rows["offset"])
            lengths = np.asarray(rows["length"])
            with files.open(shard_file_name(shard)) as stream:
                for chunk in slice_by_size(lengths, _READ_TOKENS):
                    spans = zip(offsets[chunk], lengths[chunk])
                    ids = np.concatenate(
                        [read_values(stream, id_dtype, *span) for span in spans]
                    )
                    columns = {
                        name: rows[name][chunk] for name in ("doc_id", "copy", "shard")
                    }
                    columns["ids"] = to_binary_array(ids.astype("<u4"), lengths[chunk])
                    columns["start"] = shard_starts[shard] + offsets[chunk]
                    yield pa.record_batch(columns)

    key_schema = _schema_ddl(keys, "doc_id", "copy")
    return (
        _repartition_by_index_part(keys, len(index_sizes))
        .mapInArrow(lookup_locations, f"{key_schema}, {_LOCATION_SCHEMA}")
        .repartitionById(len(shard_sizes), "shard")
        .sortWithinPartitions("shard", "offset")
        .mapInArrow(read_tokens, f"{key_schema}, shard int, ids binary, start long")
    )


def stored_order() -> list[Column]:
    """Return `order_by` columns that preserve the on-disk row order of a Spark-written table."""
    file_name = input_file_name()
    return [
        length(file_name),
        file_name,
        input_file_block_start(),
        monotonically_increasing_id(),
    ]


def _files(spark: SparkSession, path: str) -> TokenFiles:
    uri = quote(folders.qualify_path(spark, path), safe=":/@")
    return TokenFiles(uri.replace("s3a://", "s3://", 1))


def _schema_ddl(df: DataFrame, *names: str) -> str:
    return ", ".join(
        f"{name} {df.schema[name].dataType.simpleString()}" for name in names
    )


def _to_dense_list(rows: list, size: int) -> list[int]:
    values_by_index = {row[0]: row[1] for row in rows}
    return [values_by_index.get(index, 0) for index in range(size)]


def _with_copy_index(locations: DataFrame) -> DataFrame:
    """Number the rows of each `doc_id` in storage order, avoiding skew from frequent ids."""
    sort_key = shiftleft(col("shard").cast("long"), _OFFSET_BITS) + col("offset")
    numbered = with_copy_numbers(
        locations.withColumn("place", sort_key), "copy", ["doc_id"], "place"
    )
    return numbered.withColumn("copy", col("copy") - 1).drop("place")


def _repartition_by_index_part(df: DataFrame, num_parts: int) -> DataFrame:
    """Repartition to one partition per index file. Key hashing must match `TokenReader.get`."""
    digest = md5(concat_ws(":", "copy", "doc_id"))
    part = (conv(digest.substr(1, 8), 16, 10).cast("long") % num_parts).cast("int")
    return df.withColumns({"key": unhex(digest), "part": part}).repartitionById(
        num_parts, "part"
    )


def _iter_key_runs(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        offsets = find_run_offsets(np.asarray(batch[key]))
        for rows in map(batch.slice, offsets, np.diff(offsets)):
            yield rows[key][0].as_py(), rows


def _iter_index_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for part, rows in _iter_key_runs(rebatch_by_key(batches, "part"), "part"):
        yield part, flatten_texts(rows["key"])[0].view(KEY_DTYPE), rows
