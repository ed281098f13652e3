"""A run-length compressed Burrows-Wheeler index (Gagie, Navarro and Prezza, "Fully functional suffix trees", 2020).

The Burrows-Wheeler transform (BWT) lists the symbol preceding each sorted suffix, and has long runs on repetitive
text. The index stores a few integers per run and one bit per row instead of the text or its suffix array. This is
enough to traverse each phrase backwards while tracking the lexicographically preceding suffix and the length of the
longest common prefix (LCP) with it.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from trackledger.llm.arrays import mark_run_starts

# Bytes are encoded as symbols 1 to 256; 0 terminates a phrase.
_TERMINATOR = 0
# Two ranks and a position must fit into one int64 sort key.
MAX_SYMBOLS = 2**21 - 1


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only the suffixes that are still tied.

    Each start position is packed into the low bits of its sort key, since sorting values is much faster than argsort.
    """
    size = len(text)
    start_bits = len(text).bit_length()
    if size > MAX_SYMBOLS:
        raise ValueError(f"an index holds at most {MAX_SYMBOLS} symbols")
    codes = np.cumsum(np.bincount(text) > 0)
    code_bits = int(codes[-1]).bit_length()
    prefix_length = (63 - start_bits) // code_bits
    padded = np.append(codes[text], np.zeros(prefix_length, np.int64))
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_length):
        keys <<= code_bits
        keys |= padded[offset : offset + size]

    suffix_array = np.empty(size, np.int64)
    rows = np.arange(size)
    starts = np.arange(size)
    # A suffix's rank is the first row (1-based) of its tie group; the empty suffix has rank 0.
    ranks = np.zeros(size + 1, np.int32)
    while len(rows):
        keys = np.sort(keys << start_bits | starts)
        suffix_array[rows] = starts = keys & (1 << start_bits) - 1
        is_group_start = mark_run_starts(keys >> start_bits)
        ranks[starts] = current_ranks = np.maximum.accumulate(rows * is_group_start) + 1
        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        rows, starts = rows[tied], starts[tied]
        keys = current_ranks[tied] << start_bits | ranks.take(
            starts + prefix_length, mode="clip"
        )
        prefix_length *= 2
    return suffix_array


def _common_prefix_lengths(
    data: bytes, left: np.ndarray, right: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Return LCP lengths at offsets ``left`` and ``right``, capped at ``limits``, comparing eight bytes at a time."""
    words = np.ndarray(len(data), "<u8", data + bytes(8), strides=1)
    lengths = np.zeros(len(left), np.int64)
    active = np.arange(len(left))
    while len(active):
        diff_bits = (
            words[left[active] + lengths[active]]
            ^ words[right[active] + lengths[active]]
        )
        lengths[active] += np.bitwise_count(~diff_bits & (diff_bits - 1)) // 8
        active = active[(diff_bits == 0) & (lengths[active] < limits[active])]
    return np.minimum(lengths, limits)


class _RankBitVector:
    """A bit vector with constant-time rank queries (the number of set bits up to and including a row)."""

    def __init__(self, bits: np.ndarray):
        self._words = np.packbits(
            np.append(bits, np.zeros(-len(bits) % 64, bool)), bitorder="little"
        ).view("<u8")
        counts = np.bitwise_count(self._words).astype(np.int64)
        self._before = np.cumsum(counts) - counts

    def rank(self, rows: np.ndarray) -> np.ndarray:
        word_idx = rows >> 6
        return self._before[word_idx] + np.bitwise_count(
            self._words[word_idx] << (~rows & 63).view(np.uint64)
        )


class RunIndex:
    """An index of one or more phrases. Positions are offsets into their concatenation, with a terminator after each."""

    def __init__(self, phrases: Sequence[bytes]):
        self.lengths = np.array([len(phrase) for phrase in phrases])
        self.starts = np.cumsum(self.lengths + 1) - self.lengths - 1
        data = b"\0".join([*phrases, b""])
        ends = self.starts + self.lengths
        text = np.frombuffer(data, np.uint8).astype(np.uint16) + 1
        text[ends] = _TERMINATOR
        self.size = len(text)

        suffix_array = build_suffix_array(text)
        bwt = text[suffix_array - 1]
        is_run_start = mark_run_starts(bwt)
        self._run_starts = np.flatnonzero(is_run_start)
        self._heads = _RankBitVector(is_run_start)
        # Terminators sort first, and each backward traversal starts from one of their rows.
        self._end_rows = np.argsort(suffix_array[: len(phrases)])

        # The LF mapping (one step backwards) keeps each run contiguous and orders the runs by symbol.
        symbol_order = np.argsort(bwt[self._run_starts], kind="stable")
        run_lengths = np.diff(self._run_starts, append=self.size)[symbol_order]
        self._moved_to = np.empty(self.runs, np.int64)
        self._moved_to[symbol_order] = np.cumsum(run_lengths) - run_lengths
        # After mapping, a run's first row follows another run's last row, whose suffix array value is the sample.
        self._sample = suffix_array[self._moved_to - 1]
        mapped_positions = suffix_array[self._moved_to]
        remaining_bytes = np.repeat(ends, self.lengths + 1) - np.arange(self.size)
        limits = np.minimum(
            remaining_bytes[mapped_positions], remaining_bytes[self._sample]
        )
        self._sample_length = _common_prefix_lengths(
            data, mapped_positions, self._sample, limits
        )

    @property
    def runs(self) -> int:
        return len(self._run_starts)

    def matching_statistics(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and length of each position's longest match among lexicographically smaller suffixes.

        All phrases are traversed backwards in lockstep. Within a run, the match is extended by the shared symbol.
        At the start of a run, it is reset to the run's sample.
        """
        pointers = np.zeros(self.size, np.int64)
        lengths = np.zeros(self.size, np.int64)
        longest_first = np.argsort(-self.lengths)
        active_counts = np.searchsorted(
            -self.lengths[longest_first], -np.arange(self.lengths.max())
        )
        position = (self.starts + self.lengths)[longest_first]
        row = self._end_rows[longest_first]
        # At a terminator, the match has length 0 and points to the previous terminator in suffix order.
        sorted_ends = (self.starts + self.lengths)[np.argsort(self._end_rows)]
        pointer = sorted_ends[row - 1]
        length = np.zeros(len(position), np.int64)
        for count in active_counts:
            position, row = position[:count] - 1, row[:count]
            run = self._heads.rank(row) - 1
            offset = row - self._run_starts[run]
            pointers[position] = pointer = np.where(
                offset > 0, pointer[:count] - 1, self._sample[run]
            )
            lengths[position] = length = np.where(
                offset > 0, length[:count] + 1, self._sample_length[run]
            )
            row = self._moved_to[run] + offset
        return pointers, lengths
