"""Detect near-duplicate documents using SimHash and an exact Hamming distance search in vantage-point trees.

Fingerprints are deduplicated before the search, so identical documents form a single point. The top levels of the
tree are built from a sample and partition the points into shards that overlap at their boundaries. Each task then
builds the subtree for its shard. The sample only affects shard balance, not which documents are connected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackledger.llm.arrays import batch_by_size, label_components
from trackledger.llm.frames import (
    DOCUMENT_KEY_COLS,
    Workspace,
    document_key,
    restore_doc_id,
    pack_row,
    project,
    store,
    text_or_empty,
    unpack_row,
)
from trackledger.llm.vantage_tree import VantageTree, iter_close_pairs
from trackledger.operators.graphs import connected_components
from trackledger.operators.ranking import newest

_HASH_SEED = 42
_SHINGLES_PER_BATCH = 1 << 15
_LINKS_PER_BATCH = 1 << 20
_SAMPLES_PER_SHARD = 128
_MAX_SAMPLES = 1 << 20


def simhash(text: bytes, shingle_words: int = 3) -> int:
    """Return the unsigned fingerprint of UTF-8 text: the bits set in more than half of its shingles' XXH64 hashes.

    Shingles are consecutive words joined by a space, with A-Z lowercased. Repeated shingles count each time. Text
    with fewer than ``shingle_words`` words forms a single shingle, and text with no words has fingerprint 0.
    """
    tokens = text.lower().split()
    width = min(shingle_words, len(tokens))
    shingles = map(b" ".join, zip(*(tokens[offset:] for offset in range(width))))
    hash_fn = xxhash.xxh64_intdigest
    hashes = np.array([hash_fn(shingle, _HASH_SEED) for shingle in shingles], ">u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * bit_counts > len(hashes)).tobytes())


def find_near_duplicate_groups(
    docs: DataFrame,
    max_distance: int = 2,
    shingle_words: int = 3,
    shard_points: int = 50_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (``simhash`` as a signed bigint) and ``component_id`` for each input row.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits. Each connected component is
    identified by its smallest document id. ``shard_points`` is the target number of distinct fingerprints per shard.

    Text that is null or has no words gets fingerprint 0 and is linked as usual. Long text is not truncated, and
    duplicate rows are preserved. Rows with a null id are included, but ``component_id`` is null only if every id in
    the component is null. Empty input returns an empty DataFrame.
    """
    grouped = _assign_groups(
        docs, max_distance, shingle_words, shard_points, id_col, text_col
    )
    component_ids = store(
        grouped.groupBy("group").agg(F.min(restore_doc_id("doc")).alias("component_id"))
    )
    return grouped.join(component_ids, "group").select(
        restore_doc_id("doc").alias("doc_id"), "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    max_distance: int = 2,
    shingle_words: int = 3,
    shard_points: int = 50_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row per group from ``find_near_duplicate_groups``, choosing the smallest id (nulls last)."""
    grouped = _assign_groups(
        docs, max_distance, shingle_words, shard_points, id_col, text_col
    )
    min_key = F.min(
        F.struct(restore_doc_id("doc").isNull().alias("nameless"), *DOCUMENT_KEY_COLS)
    )
    canonical_keys = (
        grouped.groupBy("group")
        .agg(min_key.alias("first"))
        .select("first.doc", "first.variant")
    )
    unique_docs = newest(
        pack_row(docs, **document_key(id_col, text_or_empty(text_col))),
        DOCUMENT_KEY_COLS,
        ["doc"],
    )
    return unpack_row(unique_docs.join(canonical_keys, DOCUMENT_KEY_COLS, "left_semi"))


def link_fingerprints(
    points: DataFrame, max_distance: int, shard_points: int
) -> DataFrame:
    """Return edges (``a``, ``b``) that form the same connected components as all pairs within ``max_distance``.

    ``points`` must be materialized and hold distinct ``fingerprint`` values. Each shard finds all its close pairs
    but emits at most one edge per point, regardless of cluster density.
    """
    num_points = points.count()
    stride = max(shard_points // _SAMPLES_PER_SHARD, num_points // _MAX_SAMPLES + 1)
    sample = points.filter(F.xxhash64("fingerprint") % stride == 0).limit(
        2 * _MAX_SAMPLES
    )
    sample_points = (
        _get_unsigned_fingerprints(sample.toArrow())
        if num_points > shard_points
        else np.empty(0, np.uint64)
    )
    routing_tree = VantageTree.grow(
        np.sort(sample_points), max_distance, max(shard_points // stride, 8)
    )

    def assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunks in batch_by_size(
            map(_get_unsigned_fingerprints, batches), len, _LINKS_PER_BATCH
        ):
            shard_ids, shards = zip(*routing_tree.route(np.concatenate(chunks)))
            columns = np.repeat(
                shard_ids, [len(shard) for shard in shards]
            ), np.concatenate(shards).view(np.int64)
            yield pa.record_batch(list(columns), names=["shard", "fingerprint"])

    def find_shard_edges(shard):
        fingerprints = np.sort(_get_unsigned_fingerprints(shard))
        labels = np.arange(len(fingerprints))
        for chunks in batch_by_size(
            iter_close_pairs(fingerprints, max_distance),
            lambda pair: len(pair[0]),
            _LINKS_PER_BATCH,
        ):
            endpoints = (
                labels[np.searchsorted(fingerprints, np.concatenate(side))]
                for side in zip(*chunks)
            )
            labels = label_components(len(fingerprints), *endpoints)[labels]
        non_roots = np.flatnonzero(labels != np.arange(len(fingerprints)))
        return pa.table(
            {
                "a": fingerprints[labels[non_roots]].view(np.int64),
                "b": fingerprints[non_roots].view(np.int64),
            }
        )

    shard_assignments = points.mapInArrow(
        assign_shards, "shard bigint, fingerprint bigint"
    )
    return shard_assignments.groupBy("shard").applyInArrow(
        find_shard_edges, "a bigint, b bigint"
    )


def _get_unsigned_fingerprints(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return rows["fingerprint"].to_numpy().view(np.uint64)


def _assign_groups(
    docs: DataFrame,
    max_distance: int,
    shingle_words: int,
    shard_points: int,
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Return each row's key, ``fingerprint`` and ``group``, the minimum fingerprint in its connected component."""
    if not 0 <= max_distance < 64 or shingle_words < 1 or shard_points < 1:
        raise ValueError(
            "max_distance must be between 0 and 63, and shingle_words and shard_points at least 1"
        )

    def compute_fingerprints(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array(
                [simhash(text.as_py(), shingle_words) for text in batch["text"]],
                np.uint64,
            )
            yield batch.drop_columns("text").append_column(
                "fingerprint", pa.array(values.view(np.int64))
            )

    text = text_or_empty(text_col)
    texts = project(docs, **document_key(id_col, text), text=text.cast("binary"))
    with Workspace(docs.sparkSession) as workspace:
        fingerprints = workspace.keep(
            texts.mapInArrow(
                compute_fingerprints, "doc bigint, variant int, fingerprint bigint"
            )
        )
        points = workspace.keep(fingerprints.select("fingerprint").distinct())
        components = connected_components(
            link_fingerprints(points, max_distance, shard_points)
        )
        labelled = fingerprints.join(
            workspace.keep(components.selectExpr("node AS fingerprint", "least")),
            "fingerprint",
            "left",
        )
        return store(
            labelled.select(
                *fingerprints.columns, F.coalesce("least", "fingerprint").alias("group")
            )
        )
