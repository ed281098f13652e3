"""Split texts into overlapping phrases so that identical byte windows always fall in phrases with the same anchor.

A window's anchor is its minimizer: the minimum hash over its fixed-length substrings. It therefore depends only on
the window's bytes. A phrase is the text covered by consecutive windows with the same anchor.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackledger.llm.arrays import (
    batch_by_size,
    mark_run_starts,
    expand_counts,
    window_hashes,
    window_minima,
)
from trackledger.llm.frames import DOCUMENT_KEY_COLS
from trackledger.llm.shared_keys import find_records_with_shared_keys

POSITION_COLS = [*DOCUMENT_KEY_COLS, "start"]

_FIELDS = {
    "doc": "bigint",
    "variant": "int",
    "start": "int",
    "offset": "int",
    "length": "int",
    "anchor": "bigint",
}
_BYTES_PER_BATCH = 1 << 16
# In periodic text an anchor can repeat indefinitely, so cap the number of windows per phrase.
_MAX_WINDOWS = 128


def locate_repeated_anchors(
    segments: DataFrame, window_bytes: int, anchor_bytes: int
) -> DataFrame:
    """Return the ``offset``, ``length`` and ``anchor`` of phrases in document segments (``POSITION_COLS``, binary ``text``).

    A phrase is omitted if its anchor does not recur, either in another phrase or within the phrase itself.
    """

    def locate_phrases(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
        segment_idx, offset, length, anchor, is_periodic = _extract_batch_phrases(
            batch["text"], window_bytes, anchor_bytes
        )
        positions = {
            name: batch[name].to_numpy()[segment_idx] for name in POSITION_COLS
        }
        return positions | {
            "offset": offset,
            "length": length,
            "anchor": anchor,
            "shared": is_periodic,
        }

    total_bytes = segments.agg(F.sum(F.length("text"))).first()[0] or 0
    # The sliding minimum of n random hashes changes at a rate of 2 / (n + 1), the minimizer density.
    expected_phrases = 2 * total_bytes // (window_bytes - anchor_bytes + 2)
    sorted_segments = segments.select(*POSITION_COLS, "text").sortWithinPartitions(
        *POSITION_COLS
    )
    return find_records_with_shared_keys(
        sorted_segments, locate_phrases, _FIELDS, "anchor", expected_phrases
    )


def _extract_batch_phrases(
    texts: pa.Array, window_bytes: int, anchor_bytes: int
) -> np.ndarray:
    """Return one array column per phrase: text index, offset, length, anchor and whether the anchor repeats in it."""
    results = [np.empty((5, 0), np.int64)]
    for batch in batch_by_size(
        _iter_text_chunks(texts, window_bytes),
        lambda chunk: len(chunk[2]),
        _BYTES_PER_BATCH,
    ):
        text_indices, chunk_offsets, chunks = zip(*batch)
        chunk_idx, offset, *other_fields = _extract_phrases(
            chunks, window_bytes, anchor_bytes
        )
        results.append(
            [
                np.take(text_indices, chunk_idx),
                np.take(chunk_offsets, chunk_idx) + offset,
                *other_fields,
            ]
        )
    return np.concatenate(results, axis=1)


def _iter_text_chunks(
    texts: pa.Array, window_bytes: int
) -> Iterator[tuple[int, int, bytes]]:
    """Yield (text index, offset, chunk) with a bounded chunk size. Every window lies in exactly one chunk."""
    for text_idx, value in enumerate(texts):
        text = value.as_py()
        for offset in range(0, len(text) - window_bytes + 1, _BYTES_PER_BATCH):
            yield text_idx, offset, text[
                offset : offset + _BYTES_PER_BATCH + window_bytes - 1
            ]


def _extract_phrases(
    chunks: Sequence[bytes], window_bytes: int, anchor_bytes: int
) -> tuple[np.ndarray, ...]:
    hashes = window_hashes(
        np.frombuffer(b"".join(chunks), np.uint8), anchor_bytes
    ).view(np.int64)
    hashes_per_window = window_bytes - anchor_bytes + 1
    anchors = window_minima(hashes, hashes_per_window)
    chunk_bounds = np.cumsum([0, *map(len, chunks)])
    # Windows starting at or after these offsets would cross into the next chunk.
    stops = chunk_bounds[1:] - window_bytes + 1
    is_boundary = np.append(mark_run_starts(anchors), True)
    is_boundary[chunk_bounds[:-1]] = is_boundary[stops] = True
    run_bounds = np.flatnonzero(is_boundary)
    chunk_idx = np.searchsorted(chunk_bounds, run_bounds[:-1], "right") - 1
    run_lengths = np.where(run_bounds[:-1] < stops[chunk_idx], np.diff(run_bounds), 0)

    run_idx, part_idx = expand_counts(-(-run_lengths // _MAX_WINDOWS))
    start = run_bounds[run_idx] + part_idx * _MAX_WINDOWS
    num_windows = np.minimum(
        run_lengths[run_idx] - part_idx * _MAX_WINDOWS, _MAX_WINDOWS
    )
    is_periodic = np.isin(
        anchors[start], _find_periodic_anchors(hashes, anchors, hashes_per_window)
    )
    return (
        chunk_idx[run_idx],
        start - chunk_bounds[chunk_idx[run_idx]],
        num_windows + window_bytes - 1,
        anchors[start],
        is_periodic,
    )


def _find_periodic_anchors(
    hashes: np.ndarray, anchors: np.ndarray, hashes_per_window: int
) -> np.ndarray:
    """Return anchors that occur twice with no other anchor in between. Only then can a phrase match itself."""
    max_anchor = ~window_minima(
        np.pad(~anchors, hashes_per_window - 1, "edge"), hashes_per_window
    )
    minimizers = hashes[hashes == max_anchor]
    return minimizers[~mark_run_starts(minimizers)]
