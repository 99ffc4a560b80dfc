"""Token store file layout, and lookups by key that do not require Spark.

    tokens-000007.bin   raw little-endian token ids of whole documents, each ending in the end token
    index-000002.bin    the pilots of a minimal perfect hash function, then one entry per slot
    keys/               Parquet: the `doc_id` and `copy` of every document
    manifest.json       the token id dtype and the file sizes; written last

A key's MD5 digest selects an index file and a slot in it. The slot's entry holds the location of
the token ids, plus 64 bits of the digest as a fingerprint for detecting missing keys. A lookup
takes three small reads, regardless of the size of the store.
"""

import hashlib
import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem

from meterline.llm.perfect_hash import (
    KEY_DTYPE,
    PILOT_DTYPE,
    bucket_count,
    compute_buckets,
    find_pilots,
    compute_slots,
)

INDEX_ENTRY_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("offset", "<i8"), ("length", "<i4"), ("shard", "<i4")]
)
LOCATION_FIELDS = ("shard", "offset", "length")


class Manifest(NamedTuple):
    """The NumPy dtype of token ids, the token count per shard and the key count per index file."""

    id_type: str
    shard_tokens: list[int]
    index_keys: list[int]


class TokenFiles(NamedTuple):
    """A token store directory, as a URI that Arrow's file systems can open on every machine."""

    uri: str

    @contextmanager
    def create(self, name: str) -> Iterator[pa.NativeFile]:
        """Write to a temporary file unique to this attempt, and rename it on success."""
        file_system, directory = FileSystem.from_uri(self.uri)
        file_system.create_dir(directory)
        temp_path = f"{directory}/_{uuid.uuid4().hex}-{name}"
        with file_system.open_output_stream(temp_path) as stream:
            yield stream
        file_system.move(temp_path, f"{directory}/{name}")

    def open(self, name: str) -> pa.NativeFile:
        """Open a file for random-access reads."""
        file_system, directory = FileSystem.from_uri(self.uri)
        return file_system.open_input_file(f"{directory}/{name}")

    def write_manifest(self, manifest: Manifest) -> None:
        """Write the manifest, which marks the store as complete."""
        with self.create("manifest.json") as stream:
            stream.write(json.dumps(manifest._asdict()).encode())

    def read_manifest(self) -> Manifest:
        """Read the manifest. A partially written store has none and cannot be read."""
        with self.open("manifest.json") as stream:
            return Manifest(**json.loads(stream.read()))

    def write_index(
        self, partition: int, keys: np.ndarray, locations: pa.RecordBatch
    ) -> None:
        """Write one index file mapping `keys` to their `LOCATION_FIELDS` columns."""
        pilots = find_pilots(keys)
        slots = compute_slots(keys, pilots[compute_buckets(keys, len(keys))], len(keys))
        entries = np.zeros(len(keys), INDEX_ENTRY_DTYPE)
        entries["fingerprint"][slots] = keys["low"]
        for name in LOCATION_FIELDS:
            entries[name][slots] = locations[name]
        with self.create(index_file_name(partition)) as stream:
            stream.write(pilots.tobytes() + entries.tobytes())

    def look_up_all(
        self, partition: int, num_entries: int, keys: np.ndarray
    ) -> np.ndarray:
        """Look up `keys` in an index file of `num_entries`, raising KeyError if any is missing."""
        with self.open(index_file_name(partition)) as stream:
            pilots = read_values(stream, PILOT_DTYPE, 0, bucket_count(num_entries))
            entries = read_values(
                stream, INDEX_ENTRY_DTYPE, 0, num_entries, after=pilots.nbytes
            )
        matches = entries[
            compute_slots(keys, pilots[compute_buckets(keys, num_entries)], num_entries)
        ]
        if not np.array_equal(matches["fingerprint"], keys["low"]):
            raise KeyError(
                f"{index_file_name(partition)} lacks a key that the store lists"
            )
        return matches


class TokenReader:
    """Constant-time document lookup by key, for use in a training data loader."""

    def __init__(self, uri: str):
        self.files = TokenFiles(uri)
        self.manifest = self.files.read_manifest()

    def get(self, doc_id: int | str | None, copy: int = 0) -> np.ndarray | None:
        """Return a document's token ids including the end token, or None if it is not found.

        `copy` distinguishes rows that share a `doc_id`.
        """
        key_text = str(copy) if doc_id is None else f"{copy}:{doc_id}"
        digest = hashlib.md5(key_text.encode(), usedforsecurity=False).digest()
        partition = int.from_bytes(digest[:4]) % len(self.manifest.index_keys)
        key = np.frombuffer(digest, KEY_DTYPE)
        num_entries = self.manifest.index_keys[partition]
        if not num_entries:
            return None
        with self.files.open(index_file_name(partition)) as index:
            pilot = read_values(
                index, PILOT_DTYPE, compute_buckets(key, num_entries)[0], 1
            )
            slot = compute_slots(key, pilot, num_entries)[0]
            pilot_bytes = bucket_count(num_entries) * PILOT_DTYPE.itemsize
            (entry,) = read_values(index, INDEX_ENTRY_DTYPE, slot, 1, after=pilot_bytes)
        if entry["fingerprint"] != key["low"][0]:
            return None
        with self.files.open(shard_file_name(entry["shard"])) as shard:
            return read_values(
                shard, self.manifest.id_type, entry["offset"], entry["length"]
            )


def shard_file_name(shard: int) -> str:
    """Return the file name of a token shard."""
    return f"tokens-{shard:06d}.bin"


def index_file_name(partition: int) -> str:
    """Return the file name of an index partition."""
    return f"index-{partition:06d}.bin"


def read_values(
    stream: pa.NativeFile, dtype: np.dtype | str, start: int, count: int, after: int = 0
) -> np.ndarray:
    """Read `count` values from index `start` of an array that begins at byte offset `after`."""
    item_size = np.dtype(dtype).itemsize
    data = stream.read_at(int(count) * item_size, after + int(start) * item_size)
    return np.frombuffer(data, dtype, count=count)
