"""Vectorized word splitting and hashing over UTF-8 bytes."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from meterline.llm.arrays import (
    flatten_texts,
    splitmix64,
    counts_to_offsets,
    counts_to_run_ids,
    concat_ranges,
    find_run_offsets,
)

SPACE = ord(" ")

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def build_normalization_table(separators: str = "") -> bytes:
    """Build a byte table that lowercases A-Z and maps ASCII whitespace and `separators` to spaces."""
    delimiters = (string.whitespace + separators).encode()
    return bytes.maketrans(delimiters, b" " * len(delimiters)).lower()


def normalize_bytes(texts: pa.Array, table: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Pad each text with a space on both sides, apply `table`, and return the bytes and offsets."""
    padded = pc.binary_join_element_wise(
        b"", texts.cast(pa.binary()).fill_null(b""), b"", b" "
    )
    data, offsets = flatten_texts(padded)
    return np.frombuffer(data.tobytes().translate(table), np.uint8), offsets


class Words(NamedTuple):
    """The words of a batch of texts, as ordered byte spans of `data`, with word counts per text."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over 8-byte blocks."""
        blocks = np.ndarray(
            len(self.data), "<u8", self.data.tobytes() + bytes(8), strides=(1,)
        )

        def hash_blocks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            salt = remaining.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
            return splitmix64(
                (blocks[offsets] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]) + salt
            )

        hashes = hash_blocks(self.starts, self.lengths)
        long_words = np.flatnonzero(self.lengths > 8)
        extra_blocks = (self.lengths[long_words] - 1) // 8
        word_ids = np.repeat(long_words, extra_blocks)
        block_offsets = 8 * concat_ranges(1, extra_blocks)
        np.add.at(
            hashes,
            word_ids,
            hash_blocks(
                self.starts[word_ids] + block_offsets,
                self.lengths[word_ids] - block_offsets,
            ),
        )
        return hashes


def split_words(texts: pa.Array, table: bytes) -> Words:
    """Normalize the texts with a table from `build_normalization_table`, then split on spaces."""
    data, offsets = normalize_bytes(texts, table)
    in_word = data != SPACE
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = boundaries[::2].copy()
    ends = boundaries[1::2]
    return Words(data, starts, ends - starts, np.diff(np.searchsorted(starts, offsets)))


def distinct_per_text(
    values: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each text's values, and return them with the distinct count per text."""
    values = values.copy()
    text_ids = counts_to_run_ids(counts)
    for text_values in np.split(values, counts_to_offsets(counts)[1:-1]):
        text_values.sort()
    run_starts = find_run_offsets(values, text_ids)[:-1]
    return values[run_starts], np.bincount(text_ids[run_starts], minlength=len(counts))
