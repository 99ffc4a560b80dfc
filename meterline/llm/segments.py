"""Build shingle sets and split them into segments by partitioning the shingle hash space."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from meterline.llm.arrays import (
    splitmix64,
    counts_to_offsets,
    counts_to_run_ids,
    concat_ranges,
)
from meterline.llm.words import (
    distinct_per_text,
    build_normalization_table,
    split_words,
)

_NORMALIZATION_TABLE = build_normalization_table()
_MAX_SET_SIZE = 2**31


def shingle_sets(
    texts: pa.Array, words_per_shingle: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of each text's distinct shingles, and the shingle count per text.

    Words are split on ASCII whitespace, and A-Z is lowercased. A text with too few words produces
    one shingle, and a text with no words produces none.
    """
    words = split_words(texts, _NORMALIZATION_TABLE)
    # Zero padding completes a short text's only shingle and stops shingles from spanning texts.
    offsets = counts_to_offsets(words.counts + words_per_shingle)
    padded = np.zeros(offsets[-1] + words_per_shingle, np.uint64)
    padded[concat_ranges(offsets[:-1], words.counts)] = words.hashes()
    hashes = np.zeros(offsets[-1], np.uint64)
    for word_index in range(words_per_shingle):
        hashes *= np.uint64(0xFF51AFD7ED558CCD)
        hashes += padded[word_index : word_index + len(hashes)]
    counts = np.maximum(words.counts - words_per_shingle + 1, words.counts > 0)
    return distinct_per_text(
        splitmix64(hashes[concat_ranges(offsets[:-1], counts)]).view(np.int64), counts
    )


class BandAssignments(NamedTuple):
    """The one or two size bands in which each set is compared with larger and smaller sets.

    `segments` is the same for all sets in a band. `distance` is the maximum number of shingles by
    which the set can differ from a match in that band, and is always less than `segments`.
    """

    owner: np.ndarray
    band: np.ndarray
    segments: np.ndarray
    distance: np.ndarray


def assign_size_bands(sizes: np.ndarray, percent: int) -> BandAssignments:
    """Assign bands so that two sets at least `percent` similar share the smaller set's band."""
    upper_bounds = [0]
    while upper_bounds[-1] < _MAX_SET_SIZE:
        upper_bounds.append(
            max(2 * upper_bounds[-1], (upper_bounds[-1] + 1) * 100 // percent)
        )
    upper_bounds = np.array(upper_bounds)
    sizes = sizes.astype(np.int64)

    own_band = np.searchsorted(upper_bounds, sizes)
    lowest_band = np.searchsorted(upper_bounds, -(-sizes * percent // 100))
    bands_per_set = np.where(sizes > 0, own_band - lowest_band + 1, 0)
    set_index = counts_to_run_ids(bands_per_set)
    band = concat_ranges(lowest_band, bands_per_set)
    size = sizes[set_index]
    upper_bound = upper_bounds[band]
    max_match_size = np.where(size <= upper_bound, size * 100 // percent, upper_bound)
    distance = (size + max_match_size) * (100 - percent) // (100 + percent)
    # Use 25% more segments than the pigeonhole principle requires, so probes can skip common ones.
    num_segments = upper_bound * (100 - percent) // percent * 5 // 4 + 2
    return BandAssignments(set_index, band, num_segments, distance)


class Signatures(NamedTuple):
    """Subset hashes, each with the index of its band assignment (`placement`) and its segment."""

    placement: np.ndarray
    segment: np.ndarray
    value: np.ndarray


class Segments:
    """Sets split into segments per band. A subset is hashed by summing its shingle hashes."""

    def __init__(self, shingles: np.ndarray, sizes: np.ndarray, percent: int):
        self.places = assignments = assign_size_bands(sizes, percent)
        assigned_sizes = sizes[assignments.owner]
        self._shingles = shingles[
            concat_ranges(counts_to_offsets(sizes)[assignments.owner], assigned_sizes)
        ].view(np.uint64)
        scaled_hashes = (self._shingles >> 32) * np.repeat(
            assignments.segments.astype(np.uint64), assigned_sizes
        )
        self._cells = np.repeat(
            counts_to_offsets(assignments.segments)[:-1], assigned_sizes
        )
        self._cells += (scaled_hashes >> 32).view(np.int64)

        assignment_index = counts_to_run_ids(assignments.segments)
        segment = concat_ranges(0, assignments.segments)
        hashes = splitmix64(assignments.band[assignment_index] << 40 | segment)
        np.add.at(hashes, self._cells, self._shingles)
        self.wholes = Signatures(assignment_index, segment, hashes)

    def deletions(self) -> Signatures:
        """Return the signature of every one-shingle deletion from each segment."""
        assignment_index, segment, hashes = (
            field[self._cells] for field in self.wholes
        )
        return Signatures(assignment_index, segment, hashes - self._shingles)
