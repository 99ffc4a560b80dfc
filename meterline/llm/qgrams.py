"""Approximate matching of many passages against a batch of texts, run by each decontamination task.

A passage of `m` characters that occurs with at most `k` edits keeps at least `m + 1 - (k + 1) q` of
its q-grams (the q-gram lemma), and these lie on `k + 1` adjacent diagonals. Shared q-grams are
therefore counted in overlapping bands of diagonals (Rasmussen, Stoye and Myers, 2006), and only
bands that reach the threshold are aligned. Hash collisions only add hits, so they cannot cause
false negatives.

A passage may start at any offset of an item. The item is indexed once, and within a band the lemma
is applied again, with short q-grams, to select candidate offsets for alignment.
"""

from collections.abc import Iterator, Sequence
from functools import cache
from typing import NamedTuple

import numpy as np

from meterline.llm.arrays import (
    hash_ngrams,
    counts_to_offsets,
    counts_to_run_ids,
    concat_ranges,
    find_run_offsets,
    slice_by_size,
)

_HITS_PER_STEP = 2**20
_BANDS_PER_STEP = 2**11
_BIN_BITS = 40
_NO_MATCH = 2**30
_SHORT_QGRAM_LENGTH = 4
_STARTS_PER_SECTION = 384
# Normalised text never contains a newline, so it can separate texts without matching anything.
_PADDING_CHAR = "\n"


class MatchRule(NamedTuple):
    """Contamination criteria: an item's passage occurs with edits up to `edit_percent` of its length.

    A passage is any substring of at least `window_chars` characters, or the entire item if it is
    shorter. Items shorter than `min_chars` are ignored because they can match by chance.
    """

    edit_percent: int = 10
    window_chars: int = 80
    min_chars: int = 20

    def sections(self, item: str | None) -> list[str]:
        """Normalise the item and split it into overlapping sections.

        Every passage shorter than two windows is contained in a section. Longer passages need not
        be searched: if one matches, so does one of its halves.
        """
        text = normalise_text(item)
        overlap = 2 * self.window_chars - 2
        if len(text) < self.min_chars:
            return []
        starts = range(0, max(len(text) - overlap, 1), _STARTS_PER_SECTION)
        return [text[start : start + _STARTS_PER_SECTION + overlap] for start in starts]

    def gram_length(self, chars: int) -> int:
        """Return a q-gram length valid for every passage in a section of `chars` characters."""
        lengths = range(
            min(chars, self.window_chars), min(chars + 1, 2 * self.window_chars)
        )
        return min(gram_length(length, self.edit_percent) for length in lengths)


class Matches(NamedTuple):
    """The text index, section index and edit distance of each match. Pairs may be duplicated."""

    text: np.ndarray
    section: np.ndarray
    edits: np.ndarray


def normalise_text(text: str | None) -> str:
    """Case-fold and trim the text, and collapse each run of whitespace to a single space."""
    return " ".join((text or "").casefold().split())


@cache
def gram_length(chars: int, edit_percent: int) -> int:
    """Return the largest candidate q for which a match preserves at least 1 in 12 q-grams."""
    num_segments = chars * edit_percent // 100 + 1
    return next(
        q
        for q in (16, 8, 5, 3, 1)
        if q == 1 or 12 * (chars + 1 - num_segments * q) > chars
    )


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def _extract_windows(values: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    return values.take(starts[:, None] + np.arange(length), mode="clip")


class PassageIndex:
    """Inverted q-gram index over sections. Without `window_chars`, only entire sections match."""

    def __init__(
        self,
        sections: Sequence[str],
        edit_percent: int,
        q: int,
        window_chars: int | None = None,
    ):
        self.q = q
        self.chars = _to_code_points("".join(sections))
        self.lengths = np.array([len(section) for section in sections])
        self.starts = counts_to_offsets(self.lengths)[:-1]
        self.shortest = np.minimum(self.lengths, window_chars or self.lengths)
        self.longest = np.minimum(self.lengths, 2 * self.shortest - 1)
        passage_lengths = np.arange(self.longest.max() + 1)
        self.budgets = passage_lengths * edit_percent // 100
        min_shared_grams = passage_lengths + 1 - (self.budgets + 1) * q
        self.least_hits = np.array(
            [
                min_shared_grams[low : high + 1].min()
                for low, high in zip(self.shortest, self.longest)
            ]
        )
        self.short_q = min(q, _SHORT_QGRAM_LENGTH)
        self.short_grams = hash_ngrams(self.chars, self.short_q, 16).astype(np.uint16)
        # A band is two adjacent bins, so any `budget + 1` consecutive diagonals fit in one band.
        self.bin_width = int(self.budgets.max()) + 1
        self.reach = int(self.lengths.max()) + 4 * self.bin_width

        gram_counts = self.lengths - q + 1
        self.bits = min(int(gram_counts.sum()).bit_length() + 5, 23)
        buckets = hash_ngrams(self.chars, q, self.bits)[
            concat_ranges(self.starts, gram_counts)
        ]
        order = np.argsort(buckets)
        self.section = counts_to_run_ids(gram_counts)[order]
        self.offset = concat_ranges(0, gram_counts)[order]
        self.lists = counts_to_offsets(
            np.bincount(buckets, minlength=2**self.bits)
        ).astype(np.int32)
        self.listed = np.diff(self.lists) > 0

    def search(self, texts: Sequence[str]) -> Iterator[Matches]:
        """Yield the sections with a passage in the normalised texts, and the minimum edit distance."""
        padding = _PADDING_CHAR * self.reach
        chars = _to_code_points(padding + padding.join(texts) + padding)
        text_ends = np.cumsum([self.reach + len(text) for text in texts])
        short_grams = hash_ngrams(chars, self.short_q, 16).astype(np.uint16)
        for bands in self._promising_bands(chars):
            for batch_start in range(0, len(bands), _BANDS_PER_STEP):
                section_ids, lower_bins = np.divmod(
                    bands[batch_start:][:_BANDS_PER_STEP], 2**_BIN_BITS
                )
                starts = (lower_bins - 1) * self.bin_width
                lower_bounds = self._least_edits(short_grams, section_ids, starts)
                edits = self._fewest_edits(chars, section_ids, starts, lower_bounds)
                matched = edits < _NO_MATCH
                text_ids = np.searchsorted(text_ends, starts[matched], "right")
                yield Matches(text_ids, section_ids[matched], edits[matched])

    def _promising_bands(self, chars: np.ndarray) -> Iterator[np.ndarray]:
        """Yield bands that reach the hit threshold, as section and lower bin packed in an integer."""
        buckets = hash_ngrams(chars, self.q, self.bits)
        positions = np.flatnonzero(self.listed.take(buckets))
        posting_starts = self.lists[buckets[positions]]
        posting_counts = self.lists[buckets[positions] + 1] - posting_starts
        for batch in slice_by_size(posting_counts, _HITS_PER_STEP):
            # Overlap the next batch so that bands on the boundary are counted in full.
            batch = slice(batch.start, batch.stop + self.reach)
            postings = concat_ranges(posting_starts[batch], posting_counts[batch])
            diagonals = (
                np.repeat(positions[batch], posting_counts[batch])
                - self.offset[postings]
            )
            hits = np.sort(
                self.section[postings] << _BIN_BITS | diagonals // self.bin_width
            )
            run_offsets = find_run_offsets(hits)
            bins = hits[run_offsets[:-1]]
            hit_counts = np.diff(run_offsets)
            hit_counts[:-1] += np.where(np.diff(bins) == 1, hit_counts[1:], 0)
            yield bins[hit_counts >= self.least_hits[bins >> _BIN_BITS]]

    def _least_edits(
        self, grams: np.ndarray, section_ids: np.ndarray, starts: np.ndarray
    ) -> np.ndarray:
        """Compute a lower bound on the edit distance of a match at each band and start offset."""
        q = self.short_q
        width = 4 * self.bin_width
        lengths = self.lengths[section_ids]
        num_rows = lengths.max()
        min_lengths = self.shortest[section_ids]
        text = _extract_windows(grams, starts, num_rows + width)
        pattern = _extract_windows(self.short_grams, self.starts[section_ids], num_rows)
        is_missing = np.ones(pattern.shape, bool)
        for diagonal in range(width):
            is_missing &= text[:, diagonal : diagonal + num_rows] != pattern
        missing_cumsum = np.zeros((len(section_ids), num_rows + 1), np.int32)
        np.cumsum(is_missing, axis=1, dtype=np.int32, out=missing_cumsum[:, 1:])

        # A match remains valid when truncated to the shortest length with the same edit budget.
        sizes = np.union1d(min_lengths, np.flatnonzero(np.diff(self.budgets)) + 1)
        lower_bounds = np.full(pattern.shape, _NO_MATCH, np.int32)
        for size in sizes[(sizes >= min_lengths.min()) & (sizes <= num_rows)][::-1]:
            num_offsets = num_rows - size + 1
            num_missing = (
                missing_cumsum[:, size - q + 1 :][:, :num_offsets]
                - missing_cumsum[:, :num_offsets]
            )
            band, offset = np.divmod(
                np.flatnonzero(num_missing <= q * int(self.budgets[size])), num_offsets
            )
            is_valid = (size >= min_lengths[band]) & (offset + size <= lengths[band])
            band, offset = band[is_valid], offset[is_valid]
            lower_bounds[band, offset] = -(-num_missing[band, offset] // q)
        return lower_bounds

    def _fewest_edits(
        self,
        chars: np.ndarray,
        section_ids: np.ndarray,
        starts: np.ndarray,
        lower_bounds: np.ndarray,
    ) -> np.ndarray:
        """Return the edit distance of the best match in each band.

        The offset with the smallest lower bound is aligned first, then any that could improve on it.
        """
        edits = np.full(len(section_ids), _NO_MATCH)

        def align(bands: np.ndarray, offsets: np.ndarray) -> None:
            for batch_start in range(0, len(bands), _BANDS_PER_STEP):
                band, offset = (
                    values[batch_start:][:_BANDS_PER_STEP]
                    for values in (bands, offsets)
                )
                np.minimum.at(
                    edits,
                    band,
                    self._align(chars, section_ids[band], starts[band], offset),
                )

        candidates = np.flatnonzero(lower_bounds.min(axis=1) < _NO_MATCH)
        align(candidates, lower_bounds[candidates].argmin(axis=1))
        realign_idx, offsets = np.nonzero(
            lower_bounds[candidates] < edits[candidates, None]
        )
        align(candidates[realign_idx], offsets)
        return edits

    def _align(
        self,
        chars: np.ndarray,
        section_ids: np.ndarray,
        starts: np.ndarray,
        offsets: np.ndarray,
    ) -> np.ndarray:
        """Compute the edit distance of a match at each offset, on four diagonal bins from `starts`.

        The dynamic programming table is filled row by row, vectorised across all active bands.
        """
        width = 4 * self.bin_width
        min_lengths = self.shortest[section_ids]
        max_lengths = np.minimum(
            self.longest[section_ids], self.lengths[section_ids] - offsets
        )
        text = _extract_windows(chars, starts + offsets, max_lengths.max() + width)
        pattern = _extract_windows(
            self.chars, self.starts[section_ids] + offsets, max_lengths.max()
        )
        col_idx = np.arange(width, dtype=np.int32)
        active = np.arange(len(section_ids))
        costs = np.zeros((len(section_ids), width), np.int32)
        edits = np.full(len(section_ids), _NO_MATCH)
        for row in range(max_lengths.max()):
            diagonal = costs + (
                text[active, row : row + width] != pattern[active, row, None]
            )
            np.minimum(diagonal[:, :-1], costs[:, 1:] + 1, out=diagonal[:, :-1])
            costs = np.minimum.accumulate(diagonal - col_idx, axis=1) + col_idx
            min_costs = costs.min(axis=1)
            matched = (row + 1 >= min_lengths[active]) & (
                min_costs <= self.budgets[row + 1]
            )
            edits[active[matched]] = min_costs[matched]
            pending = (
                ~matched
                & (row + 1 < max_lengths[active])
                & (min_costs <= self.budgets[max_lengths[active]])
            )
            active, costs = active[pending], costs[pending]
            if not len(active):
                break
        return edits
