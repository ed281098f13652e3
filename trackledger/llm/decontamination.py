"""Detect and remove documents that contain benchmark items, including reformatted or lightly edited copies.

The benchmark is indexed in blocks of bounded size. Each block is broadcast, so the corpus is scanned without a
shuffle; ``qgram_filter`` performs the search within each task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackledger.llm.arrays import batch_by_size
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
from trackledger.llm.qgram_filter import (
    NormalizedTexts,
    PassageIndex,
    build_normalization_table,
)

_CHARS_PER_BATCH = 1 << 18
_MATCH_SCHEMA = "doc bigint, variant int, item_id bigint, edits bigint, passage_chars bigint, end bigint"


@dataclass(frozen=True)
class LeakRule:
    """Matching criteria for deciding whether a document contains a benchmark item.

    Both texts are lowercased, and each run of non-alphanumeric characters is collapsed to one space. A passage is
    any substring of an item with at least ``passage_chars`` characters; a shorter item is a single passage. An item
    has leaked if any passage, including the whole item, matches within an edit distance of ``error_rate`` times the
    passage length. Items shorter than ``min_chars`` are skipped because they would match by chance.

    ``q`` (the q-gram length) and ``block_chars`` (the broadcast block size) only affect performance.
    """

    error_rate: float = 0.08
    passage_chars: int = 80
    min_chars: int = 30
    q: int = 10
    block_chars: int = 4_000_000

    def __post_init__(self):
        if (
            not 0 <= self.error_rate < 0.5
            or min(self.passage_chars, self.min_chars, self.q, self.block_chars) < 1
        ):
            raise ValueError(
                "error_rate must be from 0 to below 0.5, and all lengths at least 1"
            )


def find_leaks(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    rule: LeakRule = LeakRule(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the best match for each ``doc_id`` and leaked ``item_id`` in ``benchmark_df`` (``item_id``, ``text``).

    ``passage_chars`` is the length of the matched passage, ``edits`` is its edit distance, and ``end`` is its
    zero-based, exclusive end offset in the document.

    Null and empty texts never match on either side, and long texts are searched in full. Null ids are returned as
    null. Duplicate rows are reported once, and ties between passages are broken by the earliest end offset. The
    result is empty if either input is empty.
    """
    leaks_df = _find_leak_matches(docs_df, benchmark_df, rule, id_col, text_col)
    return leaks_df.select(
        restore_doc_id("doc").alias("doc_id"),
        "item_id",
        "edits",
        "passage_chars",
        "end",
    )


def decontaminate(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    rule: LeakRule = LeakRule(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop rows flagged by ``find_leaks``. Clean rows are kept even if they share an id with a contaminated row."""
    packed_df = pack_row(docs_df, **document_key(id_col, text_or_empty(text_col)))
    return unpack_row(
        packed_df.join(
            _find_leak_matches(docs_df, benchmark_df, rule, id_col, text_col),
            DOCUMENT_KEY_COLS,
            "left_anti",
        )
    )


def _find_leak_matches(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    rule: LeakRule,
    id_col: str,
    text_col: str,
) -> DataFrame:
    spark = docs_df.sparkSession
    normalization_table = build_normalization_table()
    texts_df = project(
        docs_df,
        **document_key(id_col, text_or_empty(text_col)),
        text=text_or_empty(text_col),
    )
    with Workspace(spark) as workspace:
        match_dfs = []
        for block in batch_by_size(
            _iter_benchmark_items(benchmark_df, rule, normalization_table),
            lambda item: len(item[1]),
            rule.block_chars,
        ):
            item_ids, symbols = zip(*block)
            index = PassageIndex(symbols, rule.error_rate, rule.q, rule.passage_chars)
            match_dfs.append(
                workspace.keep(
                    _search_block(
                        texts_df,
                        index,
                        pa.array(item_ids, pa.int64()),
                        normalization_table,
                    )
                )
            )
        matches_df = (
            reduce(DataFrame.union, match_dfs)
            if match_dfs
            else spark.createDataFrame([], _MATCH_SCHEMA)
        )
        best_matches_df = matches_df.groupBy(*DOCUMENT_KEY_COLS, "item_id").agg(
            F.min(F.struct("edits", "end", "passage_chars")).alias("best")
        )
        return store(best_matches_df.select(*DOCUMENT_KEY_COLS, "item_id", "best.*"))


def _iter_benchmark_items(
    benchmark_df: DataFrame, rule: LeakRule, normalization_table: np.ndarray
) -> Iterator[tuple[int | None, np.ndarray]]:
    """Yield the id and normalized text of each item that meets ``min_chars``, fetching about one block at a time."""
    items_df = project(
        benchmark_df,
        item_id=F.col("item_id").cast("bigint"),
        text=text_or_empty("text"),
    ).distinct()
    total_chars = items_df.agg(F.sum(F.length("text"))).first()[0] or 0
    for item_id, text in items_df.repartition(
        total_chars // rule.block_chars + 1
    ).toLocalIterator():
        symbols = NormalizedTexts.of([text], normalization_table).symbols
        non_space_indices = np.flatnonzero(symbols != ord(" "))
        if (
            len(non_space_indices)
            and non_space_indices[-1] + 1 - non_space_indices[0] >= rule.min_chars
        ):
            yield item_id, symbols[non_space_indices[0] : non_space_indices[-1] + 1]


def _search_block(
    texts_df: DataFrame,
    index: PassageIndex,
    item_ids: pa.Array,
    normalization_table: np.ndarray,
) -> DataFrame:
    """Find matches for one benchmark block. Spark broadcasts its index as part of the task closure."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_offset = 0
            for text_batch in batch_by_size(
                (text.as_py() for text in batch["text"]), len, _CHARS_PER_BATCH
            ):
                matches = index.search(
                    NormalizedTexts.of(text_batch, normalization_table)
                )
                keys = (
                    batch.select(DOCUMENT_KEY_COLS)
                    .take(row_offset + matches.text)
                    .columns
                )
                passage_chars = index.passage_chars(matches.item, matches.edits)
                columns = [
                    *keys,
                    item_ids.take(matches.item),
                    matches.edits,
                    passage_chars,
                    matches.end,
                ]
                yield pa.record_batch(
                    columns,
                    names=[
                        *DOCUMENT_KEY_COLS,
                        "item_id",
                        "edits",
                        "passage_chars",
                        "end",
                    ],
                )
                row_offset += len(text_batch)

    return texts_df.mapInArrow(search_partition, _MATCH_SCHEMA)
