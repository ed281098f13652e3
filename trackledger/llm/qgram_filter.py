"""Approximate passage matching with a q-gram filter (Rasmussen, Stoye and Myers, 2006).

An edit changes at most q of a passage's m - q + 1 q-grams and shifts the rest by at most one diagonal (text offset
minus passage offset). A match with k edits therefore has at least m - q + 1 - kq shared q-grams on k + 1 adjacent
diagonals. A passage may start anywhere in its item, so a window slides along each band of diagonals. Only the band
segments where the window reaches that threshold are aligned, and the filter has no false negatives.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from trackledger.llm.arrays import (
    mark_run_starts,
    expand_counts,
    window_hashes,
    window_minima,
)

_SPACE = ord(" ")
# Unicode has no case, punctuation or whitespace beyond its first two planes.
_FOLDED_CODE_POINTS = 0x20000
_HITS_AT_ONCE = 1 << 21
_CELLS_AT_ONCE = 1 << 17
_PLACES_AT_ONCE = 1024
_SHORT_Q = 3


def build_normalization_table() -> np.ndarray:
    """Build a code point lookup table that lowercases letters, marks and digits and maps the rest to a space."""
    characters = map(chr, range(_FOLDED_CODE_POINTS))
    return np.array(
        [
            ord(c.lower()[0]) if unicodedata.category(c)[0] in "LMN" else _SPACE
            for c in characters
        ],
        "u4",
    )


class NormalizedTexts(NamedTuple):
    """Concatenated, normalized texts with runs of spaces collapsed. Text n is ``symbols[starts[n]:starts[n + 1]]``.

    ``places`` holds each symbol's offset in its original text.
    """

    symbols: np.ndarray
    starts: np.ndarray
    places: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str], table: np.ndarray) -> NormalizedTexts:
        code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
        bounds = np.cumsum([0, *map(len, texts)])
        symbols = np.where(
            code_points < len(table), table.take(code_points, mode="clip"), code_points
        )
        keep_mask = np.append((symbols != _SPACE) | mark_run_starts(symbols), False)
        keep_mask[bounds[:-1]] = True
        keep_idx = np.flatnonzero(keep_mask[:-1])
        starts = np.searchsorted(keep_idx, bounds)
        return cls(
            symbols[keep_idx],
            starts,
            keep_idx - np.repeat(bounds[:-1], np.diff(starts)),
        )


class Matches(NamedTuple):
    """Alignments within the edit budget: ``text`` and ``item`` indices, edit count and ``end`` offset in the text."""

    text: np.ndarray
    item: np.ndarray
    edits: np.ndarray
    end: np.ndarray


class PassageIndex:
    """A q-gram index of normalized items, matching passages with up to ``error_rate`` times their length in edits.

    A passage is the whole item or, if ``passage_chars`` is given, any substring of at least that length. ``q`` is
    reduced as needed to give every passage a positive threshold of shared q-grams.
    """

    def __init__(
        self,
        items: Sequence[np.ndarray],
        error_rate: float,
        q: int,
        passage_chars: int | None = None,
    ):
        self._lengths = np.array([len(item) for item in items])
        self._shortest = np.minimum(self._lengths, passage_chars or self._lengths)
        # If a passage long enough to split in two matches, so does one of its parts. Longer ones can be skipped.
        max_lengths = np.minimum(self._lengths, 2 * self._shortest - 1)
        edit_budgets = np.floor(
            np.arange(max_lengths.max() + 1) * error_rate + 1e-9
        ).astype(int)
        # Diagonals are grouped into bins of this width. A band spans two bins, so every match fits within some band.
        self._bin = int(edit_budgets[-1]) + 1
        # The ends of an alignment may deviate from its q-grams' diagonals by less than one bin on either side.
        self._lanes = 4 * self._bin
        self._chars_for = np.searchsorted(edit_budgets, np.arange(self._bin))
        edits = np.minimum(np.arange(self._bin)[:, None], edit_budgets[max_lengths])
        min_lengths = self.passage_chars(np.arange(len(items)), edits)
        self._q = min(q, int((min_lengths // (edits + 1)).min()))
        self._bounds = (min_lengths + 1 - self._q * (edits + 1)).min(axis=0)
        self._windows = min_lengths.max(axis=0)
        self._symbols = np.concatenate(items)
        self._starts = np.cumsum(self._lengths) - self._lengths

        item, item_pos = expand_counts(self._lengths - self._q + 1)
        hashes = window_hashes(self._symbols, self._q)[self._starts[item] + item_pos]
        order = np.argsort(hashes)
        self._item = item[order].astype(np.int32)
        self._place = item_pos[order].astype(np.int32)
        self._grams, self._first, self._count = np.unique(
            hashes[order], return_index=True, return_counts=True
        )
        # A lookup table of the q-grams' hash prefixes rejects most text positions without a binary search.
        prefix_bits = len(self._grams).bit_length() + 4
        self._shift = np.uint64(64 - prefix_bits)
        self._known = np.zeros(1 << prefix_bits, bool)
        self._known[self._grams >> self._shift] = True

    def passage_chars(self, item: np.ndarray, edits: np.ndarray | int) -> np.ndarray:
        """Return each item's minimum passage length that allows ``edits`` edits."""
        return np.maximum(self._shortest[item], self._chars_for[edits])

    def search(self, texts: NormalizedTexts) -> Matches:
        """Return every matching (text, item) pair, at least once with its minimum edit distance."""
        hashes = window_hashes(texts.symbols, self._q)
        text_pos = np.flatnonzero(self._known[(hashes >> self._shift).view(np.int64)])
        gram_idx = np.minimum(
            np.searchsorted(self._grams, hashes[text_pos]), len(self._grams) - 1
        )
        is_shared = self._grams[gram_idx] == hashes[text_pos]
        text_pos = text_pos[is_shared]
        gram_idx = gram_idx[is_shared]
        text_windows = sliding_window_view(
            np.pad(texts.symbols, self._lanes), self._lanes
        )

        # Frequent q-grams multiply the hits, so process them in batches that overlap by a full match length.
        batch_starts = np.flatnonzero(
            mark_run_starts(np.cumsum(self._count[gram_idx]) // _HITS_AT_ONCE)
        )
        matches = [Matches(*np.empty((4, 0), int))]
        for start, next_start in zip(batch_starts, [*batch_starts[1:], len(text_pos)]):
            stop = np.searchsorted(
                text_pos, text_pos[next_start - 1] + self._windows.max() + self._bin
            )
            segments = self._dense_parts(
                *self._full_bands(texts, text_pos[start:stop], gram_idx[start:stop])
            )
            split_points = np.flatnonzero(
                mark_run_starts(np.cumsum(segments[-1]) * self._lanes // _CELLS_AT_ONCE)
            )
            for chunk in np.split(segments, split_points, axis=1)[1:]:
                if (
                    is_candidate := self._has_short_grams(text_windows, *chunk[1:])
                ).any():
                    matches.extend(self._align(texts, *chunk[:, is_candidate]))
        return Matches(*map(np.concatenate, zip(*matches)))

    def _full_bands(
        self, texts: NormalizedTexts, text_pos: np.ndarray, gram_idx: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the q-gram hits of each band that meets the lemma's threshold, ordered along the band.

        The arrays hold each hit's band index, text index, item index, lowest band diagonal and offset in the item.
        """
        hit_idx, offset = expand_counts(self._count[gram_idx])
        posting_idx = self._first[gram_idx][hit_idx] + offset
        item = self._item[posting_idx]
        item_pos = self._place[posting_idx]
        text = (np.searchsorted(texts.starts, text_pos, "right") - 1)[hit_idx]
        # Shift each text's diagonals by this gap to keep them positive and separate from the previous text's.
        gap = int(self._lengths.max()) + 2 * self._bin
        bins = (text_pos[hit_idx] - item_pos + (text + 1) * gap) // self._bin
        bin_keys = item.astype(np.int64) * (bins.max() + 2) + bins
        order = np.argsort(bin_keys)
        bin_starts = np.flatnonzero(mark_run_starts(bin_keys[order]))
        first_hits = order[bin_starts]
        counts = np.diff(bin_starts, append=len(order))
        counts[:-1] += np.where(np.diff(bin_keys[first_hits]) == 1, counts[1:], 0)

        band, offset = expand_counts(
            np.where(counts >= self._bounds[item[first_hits]], counts, 0)
        )
        hits = order[bin_starts[band] + offset]
        hits = hits[np.lexsort((item_pos[hits], band))]
        return (
            band,
            text[hits],
            item[hits],
            bins[first_hits[band]] * self._bin - (text[hits] + 1) * gap,
            item_pos[hits],
        )

    def _dense_parts(
        self,
        band: np.ndarray,
        text: np.ndarray,
        item: np.ndarray,
        diagonal: np.ndarray,
        place: np.ndarray,
    ) -> np.ndarray:
        """Return band segments (text, item, diagonal, start, length) covering all windows that meet the threshold."""
        last_hit = np.arange(len(band)) + self._bounds[item] - 1
        earliest_start = (
            place.take(last_hit, mode="clip") + self._q - self._windows[item]
        )
        dense_idx = np.flatnonzero(
            (last_hit < np.searchsorted(band, band, "right"))
            & (earliest_start <= place)
        )
        is_segment_start = mark_run_starts(band[dense_idx]) | mark_run_starts(
            place[dense_idx] // _PLACES_AT_ONCE
        )
        first_idx = dense_idx[is_segment_start]
        last_idx = dense_idx[np.roll(is_segment_start, -1)]
        item_start = np.maximum(earliest_start[first_idx], 0)
        item_stop = np.minimum(
            place[last_idx] + self._windows[item[last_idx]],
            self._lengths[item[last_idx]],
        )
        return np.stack(
            [
                text[first_idx],
                item[first_idx],
                diagonal[first_idx],
                item_start,
                item_stop - item_start,
            ]
        )

    def _has_short_grams(
        self,
        text_windows: np.ndarray,
        item: np.ndarray,
        diagonal: np.ndarray,
        item_start: np.ndarray,
        size: np.ndarray,
    ) -> np.ndarray:
        """Check each segment against the lemma's threshold for a small q, to reject chance overlaps of a few words.

        ``text_windows`` holds the ``self._lanes`` symbols preceding each text position.
        """
        q = min(_SHORT_Q, self._q)
        segment, offset = expand_counts(size)
        item_pos = item_start[segment] + offset
        window_idx = np.clip(
            diagonal[segment] - self._bin + item_pos + self._lanes,
            0,
            len(text_windows) - 1,
        )
        is_equal = (
            text_windows[window_idx]
            == self._symbols[self._starts[item[segment]] + item_pos, None]
        )
        shared_cumsum = np.append(0, np.cumsum(window_minima(is_equal, q).any(axis=1)))

        edits = np.arange(self._bin)[:, None]
        min_lengths = np.repeat(self.passage_chars(item, edits), size, axis=1)
        rows = np.arange(len(segment))
        n_grams = min_lengths + 1 - q
        n_shared = shared_cumsum.take(rows + n_grams, mode="clip") - shared_cumsum.take(
            rows, mode="clip"
        )
        meets_threshold = (
            (n_shared >= n_grams - q * edits) & (min_lengths <= size[segment] - offset)
        ).any(axis=0)
        return np.bincount(segment[meets_threshold], minlength=len(item)) > 0

    def _align(
        self,
        texts: NormalizedTexts,
        text: np.ndarray,
        item: np.ndarray,
        diagonal: np.ndarray,
        item_start: np.ndarray,
        size: np.ndarray,
    ) -> Iterator[Matches]:
        """Run a vectorized banded alignment and yield each segment's match with the fewest edits.

        A match may start and end anywhere in its segment. Each segment has an empty initial row, one row per item
        position and one column (lane) per diagonal. ``origin`` is the earliest row from which an alignment reaches
        a cell. Each iteration allows one more edit.
        """
        lanes = np.arange(self._lanes)
        segment, offset = expand_counts(size + 1)
        item_pos = item_start[segment] + offset - 1
        initial_rows = np.flatnonzero(offset == 0)
        text_pos = (diagonal[segment] - self._bin + item_pos)[:, None] + lanes
        start = texts.starts[text]
        stop = texts.starts[text + 1]
        item_symbols = self._symbols.take(
            self._starts[item[segment]] + item_pos, mode="clip"
        )
        is_mismatch = texts.symbols.take(text_pos, mode="clip") != item_symbols[:, None]
        is_mismatch |= (text_pos < start[segment, None]) | (
            text_pos >= stop[segment, None]
        )
        is_mismatch[initial_rows] = True

        rows = np.arange(len(segment), dtype=np.int32)[:, None]
        origin = np.maximum.accumulate(rows * is_mismatch, axis=0)
        # Matching symbols cost nothing, so a cell inherits the origin of the last mismatch on its diagonal.
        last_mismatch = origin * len(lanes) + lanes
        unmatched = np.ones(len(text), bool)
        for edits in range(self._bin):
            max_origin = np.where(
                unmatched[segment, None],
                rows - self.passage_chars(item, edits)[segment, None],
                -1,
            )
            if len(ends := np.flatnonzero(origin <= max_origin.astype(np.int32))):
                matched, first_idx = np.unique(
                    segment[ends // len(lanes)], return_index=True
                )
                end_pos = np.clip(
                    np.minimum.reduceat(text_pos.take(ends), first_idx),
                    start[matched],
                    stop[matched] - 1,
                )
                yield Matches(
                    text[matched],
                    item[matched],
                    np.full(len(matched), edits),
                    texts.places[end_pos] + 1,
                )
                unmatched[matched] = False
                if not unmatched.any():
                    return
            next_origin = origin.copy()
            next_origin[1:] = origin[:-1]
            np.minimum(next_origin[1:, :-1], origin[:-1, 1:], out=next_origin[1:, :-1])
            np.minimum(next_origin[:, 1:], origin[:, :-1], out=next_origin[:, 1:])
            next_origin[initial_rows] = rows[initial_rows]
            origin = next_origin.take(last_mismatch)
