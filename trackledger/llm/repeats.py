"""Exact substring deduplication of a corpus using run-length Burrows-Wheeler indexes.

The corpus is too large to index in one task, and per-document indexes would miss cross-document matches. It is
therefore partitioned by content, as in prefix-free parsing:

1. Split the texts into phrases so that identical windows fall in phrases with the same anchor (see ``phrases``).
2. Drop phrases whose anchor occurs only once, since they cannot match. Deduplicate the rest into a dictionary of
   first occurrences, so that a passage is indexed once regardless of how many copies it has.
3. If an anchor has too many distinct phrases for one index, repeat steps 1 and 2 on them with longer anchors.
4. Index the dictionary a few anchors at a time and stream its matching statistics (see ``run_index``). Follow
   chains of long matches to resolve each window to its first occurrence.
5. Join the matches back to every occurrence of each phrase, keeping those that point to an earlier position.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackledger.llm.arrays import mark_run_starts, expand_counts, label_components
from trackledger.llm.frames import (
    DOCUMENT_KEY_COLS,
    Workspace,
    document_key,
    restore_doc_id,
    bind_once,
    pack_row,
    project,
    store,
    text_or_empty,
    unpack_row,
)
from trackledger.llm.phrases import POSITION_COLS, locate_repeated_anchors
from trackledger.llm.run_index import MAX_SYMBOLS, RunIndex

# An anchor is never split across indexes, so leave headroom for an index to exceed its target size.
_MAX_INDEX_BYTES = MAX_SYMBOLS // 4
_MAX_WINDOW_BYTES = 8192

_PHRASE_KEY_COLS = ["anchor", "digest"]
_MATCH_SCHEMA = (
    "anchor bigint, digest bigint, offset bigint, length bigint, source_doc bigint, source_variant int, "
    "source_start bigint"
)


def find_long_matches(
    docs: DataFrame,
    min_bytes: int = 100,
    index_bytes: int = 1 << 17,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the byte ranges that ``remove_repeats`` removes, with their sources. Ranges may overlap.

    The ``length`` bytes at ``start`` in ``doc_id`` also occur earlier, at ``source_start`` in ``source_id``.
    """
    matches = _find_matches(docs, min_bytes, index_bytes, id_col, text_col)
    return matches.select(
        restore_doc_id("doc").alias("doc_id"),
        "start",
        "length",
        restore_doc_id("source_doc").alias("source_id"),
        "source_start",
    )


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 100,
    index_bytes: int = 1 << 17,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add ``removed``, the maximal spans (``start``, ``end``) of duplicate bytes, and the deduplicated text.

    A byte of the UTF-8 text is a duplicate if it is part of a substring of ``min_bytes`` that also starts earlier,
    either in the same document or in one with a smaller id. Substrings are matched against the original input, may
    overlap their earlier occurrence, and never cross documents. ``kept_bytes`` holds the exact remaining bytes, and
    ``kept_text`` decodes them with U+FFFD for any character split by a span. ``index_bytes`` is the target size of
    one index and does not affect the result.

    Null text is treated as empty, text shorter than ``min_bytes`` is unchanged, and long text is not truncated.
    Null ids sort first. Different texts with the same id are ordered by hash. Rows with the same id and text count
    as one document and all get the same result. Empty input returns an empty DataFrame.
    """
    span = F.struct("start", (F.col("start") + F.col("length")).alias("end"))
    spans = (
        _find_matches(docs, min_bytes, index_bytes, id_col, text_col)
        .groupBy(*DOCUMENT_KEY_COLS)
        .agg(
            bind_once(F.sort_array(F.collect_list(span)), _merge_spans).alias("removed")
        )
    )
    text = text_or_empty(text_col)
    rows = (
        pack_row(docs, **document_key(id_col, text), text=text.cast("binary"))
        .join(store(spans), DOCUMENT_KEY_COLS, "left")
        .withColumn("removed", F.coalesce("removed", F.array()))
        .withColumn(
            "kept",
            bind_once(
                F.col("text"), lambda data: _remove_spans(data, F.col("removed"))
            ),
        )
    )
    return unpack_row(
        rows,
        "removed",
        kept_bytes=F.col("kept").cast("binary"),
        kept_text=F.make_valid_utf8("kept"),
    )


def _merge_spans(spans: Column) -> Column:
    """Merge adjacent or overlapping sorted spans. Their ends are also sorted, as no window is in two matches."""
    first_spans = F.filter(
        spans, lambda span, i: (i == 0) | (F.get(spans, i - 1)["end"] < span["start"])
    )
    last_idx = F.size(spans) - 1
    last_spans = F.filter(
        spans,
        lambda span, i: (i == last_idx) | (span["end"] < F.get(spans, i + 1)["start"]),
    )
    return F.zip_with(
        first_spans,
        last_spans,
        lambda a, b: F.struct(a["start"].alias("start"), b["end"].alias("end")),
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    """Concatenate the bytes outside the spans into a string, which may not be valid UTF-8."""
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], F.length(data))
    gaps = F.zip_with(
        starts,
        ends,
        lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
    )
    return F.array_join(gaps, "")


def _find_matches(
    docs: DataFrame, window: int, index_bytes: int, id_col: str, text_col: str
) -> DataFrame:
    if not (1 <= window <= _MAX_WINDOW_BYTES and 1 <= index_bytes <= _MAX_INDEX_BYTES):
        raise ValueError(
            f"min_bytes must be from 1 to {_MAX_WINDOW_BYTES}, and index_bytes from 1 to {_MAX_INDEX_BYTES}"
        )
    text = text_or_empty(text_col)
    segments = project(
        docs, **document_key(id_col, text), start=F.lit(0), text=text.cast("binary")
    )
    with Workspace(docs.sparkSession) as workspace:
        occurrences, to_index, sources = [], [], []
        # The final pass uses full windows as anchors, so each anchor has only one phrase.
        for anchor_bytes in sorted(
            {max(window // 3, 1), max(window * 3 // 4, 1), window}
        ):
            phrases = workspace.keep(
                _extract_repeated_anchor_phrases(
                    segments, window, anchor_bytes, workspace
                )
            )
            dictionary = workspace.keep(_get_first_occurrences(phrases))
            occurrences.append(phrases.drop("text"))
            skewed_anchors = (
                _find_skewed_anchors(dictionary, index_bytes, workspace)
                if anchor_bytes < window
                else None
            )
            if skewed_anchors is None:
                to_index.append(dictionary)
                break
            to_index.append(dictionary.join(skewed_anchors, "anchor", "left_anti"))
            segments = dictionary.join(skewed_anchors, "anchor", "left_semi")
            sources.append(_link_to_first_occurrence(segments))

        sources.append(
            workspace.keep(
                _find_first_positions(
                    reduce(DataFrame.unionByName, to_index), window, index_bytes
                )
            )
        )
        return store(
            reduce(DataFrame.unionByName, occurrences)
            .join(reduce(DataFrame.unionByName, sources), _PHRASE_KEY_COLS)
            .withColumn("start", F.col("start") + F.col("offset"))
            .filter(
                "(source_doc, source_variant, source_start) < (doc, variant, start)"
            )
            .selectExpr(
                *DOCUMENT_KEY_COLS,
                "int(start)",
                "int(length)",
                "source_doc",
                "int(source_start)",
            )
        )


def _extract_repeated_anchor_phrases(
    segments: DataFrame, window: int, anchor_bytes: int, workspace: Workspace
) -> DataFrame:
    """Count anchors without their text, then extract only the phrases whose anchor occurs more than once."""
    phrase_spans = (
        locate_repeated_anchors(segments, window, anchor_bytes)
        .groupBy(*POSITION_COLS)
        .agg(
            F.sort_array(F.collect_set(F.struct("offset", "length", "anchor"))).alias(
                "wanted"
            )
        )
    )

    def slice_phrases(data: Column) -> Column:
        return F.transform(
            "wanted",
            lambda span: span.withField(
                "text", data.substr(span["offset"] + 1, span["length"])
            ),
        )

    phrases = segments.join(workspace.keep(phrase_spans), POSITION_COLS).select(
        *POSITION_COLS, F.inline(bind_once(F.col("text"), slice_phrases))
    )
    return phrases.selectExpr(
        *DOCUMENT_KEY_COLS,
        "start + offset AS start",
        "anchor",
        "xxhash64(text) AS digest",
        "text",
    )


def _get_first_occurrences(phrases: DataFrame) -> DataFrame:
    first_occurrences = phrases.groupBy(*_PHRASE_KEY_COLS, "text").agg(
        F.min(F.struct(*POSITION_COLS)).alias("first")
    )
    return first_occurrences.select(*_PHRASE_KEY_COLS, "text", "first.*")


def _link_to_first_occurrence(dictionary: DataFrame) -> DataFrame:
    """Map phrases that will be split again to their first occurrence, the only copy processed in later passes."""
    source_exprs = (f"{name} AS source_{name}" for name in POSITION_COLS)
    return dictionary.selectExpr(
        *_PHRASE_KEY_COLS, "0 AS offset", "length(text) AS length", *source_exprs
    )


def _find_skewed_anchors(
    dictionary: DataFrame, index_bytes: int, workspace: Workspace
) -> DataFrame | None:
    sizes = dictionary.groupBy("anchor").agg(F.sum(F.length("text")).alias("bytes"))
    skewed_anchors = workspace.keep(
        sizes.filter(F.col("bytes") > index_bytes).select("anchor")
    )
    return None if skewed_anchors.isEmpty() else skewed_anchors


def _find_first_positions(
    dictionary: DataFrame, window: int, index_bytes: int
) -> DataFrame:
    """Find the first corpus position of every window in every phrase, with one row per run of consecutive windows."""

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _rebatch_by_anchor(batches, index_bytes):
            yield _match_shard(
                shard.sort_by([(name, "ascending") for name in POSITION_COLS]), window
            )

    return (
        dictionary.repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(match_partition, _MATCH_SCHEMA)
    )


def _rebatch_by_anchor(
    batches: Iterator[pa.RecordBatch], index_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch phrases sorted by anchor into shards of about ``index_bytes``, keeping each anchor in one shard."""
    remainder = []
    for batch in batches:
        rows = pa.concat_batches([*remainder, batch])
        lengths = pc.binary_length(rows["text"]).to_numpy()
        anchor_starts = np.flatnonzero(mark_run_starts(rows["anchor"].to_numpy()))
        shard_starts = anchor_starts[
            mark_run_starts(
                (np.cumsum(lengths) - lengths)[anchor_starts] // index_bytes
            )
        ]
        yield from (
            rows[start:stop] for start, stop in zip(shard_starts, shard_starts[1:])
        )
        remainder = [rows[start:] for start in shard_starts[-1:]]
    yield from remainder


def _match_shard(shard: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Match each window in a shard to its first occurrence.

    Phrases must be in corpus order, so that the minimum position in a chain of long matches is the first occurrence.
    """
    index = RunIndex(shard["text"].to_pylist())
    pointers, lengths = index.matching_statistics()
    matched = np.flatnonzero(lengths >= window)
    phrase_ids, offsets = expand_counts(index.lengths - window + 1)
    positions = index.starts[phrase_ids] + offsets
    source_positions = label_components(index.size, matched, pointers[matched])[
        positions
    ]

    run_starts = np.flatnonzero(
        mark_run_starts(positions - source_positions) | mark_run_starts(phrase_ids)
    )
    source_phrase_ids = (
        np.searchsorted(index.starts, source_positions[run_starts], "right") - 1
    )
    source_rows = shard.select(POSITION_COLS).take(source_phrase_ids)
    columns = {
        **{name: shard[name].take(phrase_ids[run_starts]) for name in _PHRASE_KEY_COLS},
        "offset": offsets[run_starts],
        "length": np.diff(run_starts, append=len(positions)) + window - 1,
        "source_doc": source_rows["doc"],
        "source_variant": source_rows["variant"],
        "source_start": source_rows["start"].to_numpy()
        + source_positions[run_starts]
        - index.starts[source_phrase_ids],
    }
    return pa.record_batch(columns)
