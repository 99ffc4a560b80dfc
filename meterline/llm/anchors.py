"""Split texts into overlapping segments so that identical windows share the same segment anchor.

A window's anchor is its minimizer: the leftmost fixed-length substring with the lowest hash. It
depends only on the window's bytes. Adjacent windows usually share an anchor, and a segment is a
run of such windows. Every window of a text belongs to exactly one segment.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from meterline.llm.arrays import find_run_offsets

_WINDOWS_PER_CHUNK = 2**16
_HASH_BASE = 0x9E3779B97F4A7C15


class Segments(NamedTuple):
    """Per-segment arrays of `text` index, `start`, `size`, `anchor` hash and anchor offset (`lead`).

    Periodic text produces runs of identical segments. Only the first is kept, with `repeated` set
    to the number of bytes the run spans. `repeated` is 0 for all other segments.
    """

    text: np.ndarray
    start: np.ndarray
    size: np.ndarray
    anchor: np.ndarray
    lead: np.ndarray
    repeated: np.ndarray


class TextSegmenter:
    """Segments texts one chunk of windows at a time, so memory use is independent of text length."""

    def __init__(self, window: int, anchor_bytes: int, seed: int = 0):
        self.window = window
        self.anchor_bytes = anchor_bytes
        base = pow(_HASH_BASE, 2 * seed + 1, 2**64)
        self._powers, self._inverses = (
            np.cumprod(np.full(_WINDOWS_PER_CHUNK + window + 1, factor, np.uint64))
            for factor in (base, pow(base, -1, 2**64))
        )

    def cut(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[Segments]:
        """Yield the segments of the texts delimited by `offsets` in `data`."""
        for start in range(0, len(data) - self.window + 1, _WINDOWS_PER_CHUNK):
            yield self._cut_slab(
                data[start:][: _WINDOWS_PER_CHUNK + self.window - 1], offsets - start
            )

    def _cut_slab(self, data: np.ndarray, offsets: np.ndarray) -> Segments:
        prefix_sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * self._powers[1 : len(data) + 1], out=prefix_sums[1:])
        hashes = prefix_sums[self.anchor_bytes :] - prefix_sums[: -self.anchor_bytes]
        hashes *= self._inverses[: len(hashes)]
        anchors = _find_minimizers(hashes, self.window - self.anchor_bytes + 1)

        # Also split runs at text boundaries, and drop windows that span two texts.
        bounds = np.concatenate([offsets, offsets - self.window + 1])
        run_offsets = np.union1d(
            find_run_offsets(anchors), bounds[(bounds > 0) & (bounds < len(anchors))]
        )
        start = run_offsets[:-1]
        size = np.diff(run_offsets) + self.window - 1
        text_ids = np.searchsorted(offsets, start, "right") - 1
        in_bounds = start + size <= offsets[text_ids + 1]
        text_ids = text_ids[in_bounds]
        start = start[in_bounds]
        size = size[in_bounds]

        keep_mask = np.ones(len(text_ids), bool)
        repeated = np.zeros(len(text_ids), np.int64)
        content_hashes = (
            prefix_sums[start + size] - prefix_sums[start]
        ) * self._inverses[start]
        repeat_offsets = find_run_offsets(text_ids, size, content_hashes)
        for run in np.flatnonzero(np.diff(repeat_offsets) > 1):
            first = repeat_offsets[run]
            last = repeat_offsets[run + 1] - 1
            run_bytes = data[start[first] : start[last] + size[last]]
            period = start[first + 1] - start[first]
            if np.array_equal(run_bytes[period:], run_bytes[:-period]):
                keep_mask[first + 1 : last + 1], repeated[first] = False, len(run_bytes)

        anchor_start = anchors[start]
        anchor_hash = hashes[anchor_start].view(np.int64)
        anchor_offset = anchor_start - start
        fields = (
            text_ids,
            start - offsets[text_ids],
            size,
            anchor_hash,
            anchor_offset,
            repeated,
        )
        return Segments(*(field[keep_mask] for field in fields))


def _find_minimizers(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the leftmost minimum in each window of `width` hashes, by upper 32 bits."""
    minima = hashes & np.uint64(0xFFFFFFFF00000000)
    minima |= np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return minima.astype(np.uint32)
