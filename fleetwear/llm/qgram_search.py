"""Approximate string matching: find every occurrence in a text of any passage window, within its edit budget.

By the q-gram lemma, a window of n characters that matches with k edits preserves at least n + 1 - q(k + 1) of its
q-grams, and these lie on k + 1 adjacent diagonals of the alignment matrix. Each passage is indexed once, shared
q-grams are counted in a sliding window over overlapping diagonal bands, and only windows that reach the threshold are
aligned (based on Rasmussen, Stoye and Myers, 2006). Hash collisions can only increase a count, so the filter has no
false negatives.

Adjacent windows are first checked as a group: if their overlap needs more than k edits, none of them can match.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

_CHARS_PER_BATCH = 1 << 18
_HITS_AT_ONCE = 1 << 20
_BANDS_PER_BATCH = 1 << 10
_MAX_SLOT_BITS = 23

# Fibonacci hashing multiplier: 2^32 divided by the golden ratio.
_HASH_FACTOR = 0x9E3779B1


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


class QgramIndex(NamedTuple):
    """An inverted index from q-grams to their positions in a set of passages."""

    q: int
    chars: np.ndarray  # code points of all passages, concatenated
    starts: np.ndarray
    lengths: np.ndarray
    window_lengths: np.ndarray
    budgets: np.ndarray
    first_posting: np.ndarray  # indexed by hash slot
    passages: np.ndarray  # indexed by posting
    offsets: np.ndarray  # indexed by posting

    @classmethod
    def of(
        cls, texts: Sequence[str], q: int, edit_percent: int, window: int | None = None
    ) -> "QgramIndex":
        """Index texts of at least `q` characters. Edit budgets are capped so that a match preserves at least one q-gram.

        Any `window` consecutive characters can match. If `window` is unset or a text is shorter, the whole text must match.
        """
        lengths = np.array([len(text) for text in texts])
        chars = to_code_points("".join(texts))
        starts = lengths.cumsum() - lengths
        window_lengths = np.minimum(lengths, window or lengths)
        budgets = np.minimum(
            window_lengths * edit_percent // 100, window_lengths // q - 1
        )
        passages, offsets = _spread(lengths - q + 1)
        bits = min(len(passages).bit_length() + 4, _MAX_SLOT_BITS)
        slots = _hash_qgrams(chars, q, bits)[starts[passages] + offsets]
        order = np.argsort(slots, kind="stable")
        first_posting = np.concatenate(
            [[0], np.bincount(slots, minlength=1 << bits).cumsum()]
        )
        postings = [
            values.astype(np.int32)
            for values in (first_posting, passages[order], offsets[order])
        ]
        return cls(q, chars, starts, lengths, window_lengths, budgets, *postings)

    @property
    def band_step(self) -> int:
        """The stride between bands, in diagonals. Bands are twice this wide, so all hits of a match fit in one band."""
        return int(self.budgets.max()) + 1

    def search(self, text: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """Yield (passage, start, end, edits) for each span of matching windows, where edits is their minimum."""
        bits = (len(self.first_posting) - 1).bit_length() - 1
        overlap = int(self.window_lengths.max()) + self.band_step
        start, stride = 0, _CHARS_PER_BATCH
        while start + self.q <= len(text):
            slots = _hash_qgrams(text[start : start + stride + overlap], self.q, bits)
            first = self.first_posting[slots]
            counts = self.first_posting[1:][slots] - first
            if counts.sum() > _HITS_AT_ONCE and stride > overlap:
                stride //= 2
                continue
            hits, shape = self._hits(first, counts)
            bands = self._full_bands(hits, shape)
            for batch in _batch_slices(len(bands)):
                yield from _merge_window_matches(
                    *self._matches(text, start, hits, shape, bands[batch]),
                    self.band_step
                )
            start = start + stride
            stride = min(2 * stride, _CHARS_PER_BATCH)

    def _hits(
        self, first: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, tuple[int, int, int]]:
        """Return all q-gram hits as sorted flat indices into a (passage, band, offset) grid, and the grid's shape."""
        positions = np.flatnonzero(counts)
        max_length = int(self.lengths.max())
        shape = (
            len(self.lengths),
            (len(counts) + max_length) // self.band_step + 2,
            max_length,
        )
        position_indices, ranks = _spread(counts[positions])
        postings = first[positions][position_indices] + ranks
        band_indices = (
            positions[position_indices] + max_length - self.offsets[postings]
        ) // self.band_step
        return (
            np.sort(
                np.ravel_multi_index(
                    (self.passages[postings], band_indices, self.offsets[postings]),
                    shape,
                )
            ),
            shape,
        )

    def _needed(self, passages: np.ndarray) -> np.ndarray:
        return self.window_lengths[passages] + 1 - self.q * (self.budgets[passages] + 1)

    def _full_bands(self, hits: np.ndarray, shape: tuple[int, int, int]) -> np.ndarray:
        """Return the candidate bands, whose total hit count reaches the q-gram threshold for one window."""
        bands = hits // shape[2]
        last_required_hit = np.arange(len(hits)) + self._needed(bands // shape[1]) - 1
        return np.unique(
            bands[
                (last_required_hit < len(hits))
                & (bands.take(last_required_hit, mode="clip") <= bands + 1)
            ]
        )

    def _matches(
        self,
        text: np.ndarray,
        text_offset: int,
        hits: np.ndarray,
        shape: tuple[int, int, int],
        bands: np.ndarray,
    ) -> np.ndarray:
        """Return the passage, offset, start, end and edit count of each window that matches in the given bands."""
        (passages, band_indices), max_length = np.divmod(bands, shape[1]), shape[2]
        diagonals = text_offset + band_indices * self.band_step - max_length
        starts = self.starts[passages]
        lengths = self.window_lengths[passages]
        budgets = self.budgets[passages]
        min_hits = self._needed(passages)

        def has_enough_hits(
            band: np.ndarray, first: np.ndarray, last: np.ndarray
        ) -> np.ndarray:
            half_band_starts = (bands[band] + np.arange(2)[:, None]) * max_length
            hit_ends = hits.searchsorted(
                half_band_starts + last + lengths[band] - self.q, "right"
            )
            return (hit_ends - hits.searchsorted(half_band_starts + first)).sum(
                axis=0
            ) >= min_hits[band]

        def align_overlap(
            band: np.ndarray, first: np.ndarray, last: np.ndarray
        ) -> np.ndarray:
            segments = np.stack(
                [
                    starts[band] + last,
                    lengths[band] + first - last,
                    diagonals[band] + last,
                ]
            )
            return np.hstack(
                [
                    segments[:, :0],
                    *(
                        self._align(text, *segments[:, batch])
                        for batch in _batch_slices(len(band))
                    ),
                ]
            )

        num_windows = self.lengths[passages] - lengths + 1
        run_length = (lengths.max() + 1) // 2
        band, run = _spread((num_windows - 1) // run_length + 1)
        runs = np.stack(
            [
                band,
                run * run_length,
                np.minimum((run + 1) * run_length, num_windows[band]) - 1,
            ]
        )
        runs = runs[:, has_enough_hits(*runs)]
        overlap_start, _, edits = align_overlap(*runs)
        band, first, last, overlap_start = np.vstack([runs, overlap_start])[
            :, edits <= budgets[runs[0]]
        ]

        run, rank = _spread(last - first + 1)
        band, offset, start = (
            band[run],
            first[run] + rank,
            (overlap_start + first - last)[run] + rank,
        )
        band, offset, start = np.stack([band, offset, start])[
            :, has_enough_hits(band, offset, offset)
        ]
        matches = np.stack(
            [passages[band], offset, start, start + lengths[band], np.zeros_like(start)]
        )
        is_inexact = self._differs(text, starts[band] + offset, lengths[band], start)
        matches[2:, is_inexact] = align_overlap(
            band[is_inexact], offset[is_inexact], offset[is_inexact]
        )
        return matches[:, matches[-1] <= budgets[band]]

    def _differs(
        self,
        text: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        positions: np.ndarray,
    ) -> np.ndarray:
        """Return a mask of the substrings of `chars` that do not exactly match the text at the given positions."""
        differs = np.zeros(len(starts), bool)
        rows = np.arange(lengths.max(initial=0))[:, None]
        for batch in _batch_slices(len(starts)):
            mismatches = _at(text, positions[batch] + rows) != self.chars.take(
                starts[batch] + rows, mode="clip"
            )
            differs[batch] = (mismatches & (rows < lengths[batch])).any(axis=0)
        return differs

    def _align(
        self,
        text: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        diagonals: np.ndarray,
    ) -> np.ndarray:
        """Return the start, end and edit count of the best banded alignment for each of a batch of `chars` substrings.

        Each cell stores its edit count times the band width, plus the distance from the top of the band to the start
        of its alignment, so ties are broken in favour of the shortest alignment.
        """
        width = 4 * self.band_step
        min_diagonals = diagonals - self.band_step
        band_offsets = np.arange(width, dtype=np.int32)[:, None]
        rows = np.arange(lengths.max() + width)[:, None]
        text_chars = _at(text, min_diagonals + rows)
        cells = np.repeat(band_offsets[::-1], len(starts), axis=1)
        gap_costs = band_offsets * width
        for row, pattern_chars in enumerate(
            self.chars.take(starts + rows[:-width], mode="clip")
        ):
            costs = cells + np.int32(width) * (
                text_chars[row : row + width] != pattern_chars
            )
            costs[:-1] = np.minimum(costs[:-1], cells[1:] + width)
            cells = np.where(
                row < lengths,
                np.minimum.accumulate(costs - gap_costs) + gap_costs,
                cells,
            )
        edits, offset_from_top = np.divmod(cells.min(axis=0), width)
        return np.stack(
            [
                min_diagonals + width - 1 - offset_from_top,
                min_diagonals + cells.argmin(axis=0) + lengths,
                edits,
            ]
        )


def _merge_window_matches(
    passages: np.ndarray,
    offsets: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    edits: np.ndarray,
    min_overlap: int,
) -> Iterator[tuple[int, int, int, int]]:
    """Merge matches of a passage's consecutive windows that overlap by at least `min_overlap` characters in the text."""
    overlap = np.minimum(ends[1:], ends[:-1]) - np.maximum(starts[1:], starts[:-1])
    is_span_start = np.ones(len(passages), bool)
    is_span_start[1:] = (
        (np.diff(passages) != 0) | (np.diff(offsets) != 1) | (overlap < min_overlap)
    )
    aggregations = (
        (np.minimum, passages),
        (np.minimum, starts),
        (np.maximum, ends),
        (np.minimum, edits),
    )
    return zip(
        *(
            ufunc.reduceat(values, np.flatnonzero(is_span_start)).tolist()
            for ufunc, values in aggregations
        )
    )


def _spread(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return every pair (i, j) with 0 <= j < counts[i], as two parallel arrays."""
    indices = np.repeat(np.arange(len(counts)), counts)
    return indices, np.arange(len(indices)) - (counts.cumsum() - counts)[indices]


def _batch_slices(count: int) -> Iterator[slice]:
    return (
        slice(start, start + _BANDS_PER_BATCH)
        for start in range(0, count, _BANDS_PER_BATCH)
    )


def _at(text: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the characters at `positions`. Out-of-bounds positions get a sentinel that matches no character."""
    return np.where(
        (positions >= 0) & (positions < len(text)),
        text.take(positions, mode="clip"),
        0xFFFFFFFF,
    )


def _hash_qgrams(chars: np.ndarray, q: int, bits: int) -> np.ndarray:
    """Return the hash slot of every q-gram along the last axis."""
    num_qgrams = chars.shape[-1] - q + 1
    hashes = np.zeros_like(chars[..., :num_qgrams])
    for offset in range(q):
        hashes += chars[..., offset : offset + num_qgrams]
        hashes *= np.uint32(_HASH_FACTOR)
    return (hashes >> (32 - bits)).astype(np.intp)
