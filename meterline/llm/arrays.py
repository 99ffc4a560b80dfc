"""NumPy and Arrow helpers for vectorised, memory-bounded processing within a task."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2**19

# Per-row overhead added to the text size, so that a chunk of empty texts is also bounded.
_ROW_BYTES = 512


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Map integers to unsigned 64-bit hashes with the bijective SplitMix64 finaliser."""
    values = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    return values ^ (values >> np.uint64(31))


def hash_ngrams(symbols: np.ndarray, length: int, bits: int) -> np.ndarray:
    """Hash every n-gram of `length` symbols to a value of `bits` bits."""
    count = max(len(symbols) - length + 1, 0)
    hashes = np.full(count, length << 21, np.uint32)
    for offset in range(length):
        hashes += symbols[offset : offset + count]
        hashes *= np.uint32(0x9E3779B1)
    return hashes >> np.uint32(32 - bits)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def counts_to_run_ids(counts: np.ndarray) -> np.ndarray:
    """Expand run lengths into the run index of each element."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + count)` into one array."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def find_run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the final end offset."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of total size at most `limit`; oversized items get their own slice."""
    offsets, start = counts_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def slice_texts(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices of about `limit` bytes each, without splitting any text."""
    return slice_by_size(
        np.asarray(pc.binary_length(texts).fill_null(0)) + _ROW_BYTES, limit
    )


def flatten_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset :][: len(texts) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and the length of each list."""
    return np.asarray(pc.list_flatten(lists)), np.asarray(
        pc.list_value_length(lists).fill_null(0)
    )


def to_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    """Build a list array from flat values and list lengths. Inverse of `flatten_lists`."""
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), pa.array(values)
    )


def to_binary_array(values: np.ndarray, counts: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from the raw bytes of `values`, split into runs of lengths `counts`."""
    offsets = (counts_to_offsets(counts) * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(counts), buffers)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build a struct array with one field per named array."""
    return pa.record_batch(fields).to_struct_array()


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by an integer `key` so that rows with the same key share a batch."""
    pending = []
    for batch in filter(len, batches):
        keys = np.asarray(batch[key])
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (pending and pending[0][key][0].as_py() != keys[0]):
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)


def union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge `roots` along the (`left`, `right`) edges; return each node's smallest reachable node."""
    while True:
        left, right = roots[left], roots[right]
        unmerged = left != right
        if not unmerged.any():
            return roots
        left = left[unmerged]
        right = right[unmerged]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
