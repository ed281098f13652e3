"""Split an ordered corpus into contiguous shards of roughly equal byte size to balance the load across readers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackledger.llm.frames import pack_row, store, text_or_empty, unpack_row
from trackledger.llm.ranges import PrefixSums

# Limits the size of the broadcast table, which has one row per shard.
MAX_SHARDS = 1_000_000


def stored_bytes(text_col: str, row_overhead: int = 16) -> Column:
    """Return a document's stored size: its UTF-8 byte length (0 if null) plus overhead for its id and length."""
    return F.octet_length(text_or_empty(text_col)).cast("bigint") + row_overhead


def shard_by_bytes(
    docs: DataFrame,
    shards: int,
    order_by: Sequence[Column | str] = ("doc_id",),
    size: Column | None = None,
) -> DataFrame:
    """Add each row's ``size``, its 0-based ``shard``, and ``slot``, its consecutive 0-based position in that shard.

    Rows are ordered by ``order_by``, their cumulative size is split into equal ranges, and each row is assigned to
    the shard containing its midpoint. A shard's size differs from the mean by at most the size of the largest row.
    ``size`` defaults to the ``stored_bytes`` of the ``text`` column. The rows are shuffled once.

    Null or negative sizes count as 0. Nulls sort first, ties are broken by size, and rows that still tie get
    adjacent positions. Shards may be empty if there are too few rows or a neighbouring row is larger than a shard.
    If all sizes are 0, all rows go to shard 0. Empty input returns an empty DataFrame.
    """
    if not 1 <= shards <= MAX_SHARDS:
        raise ValueError(f"shards must be between 1 and {MAX_SHARDS}")
    size = F.greatest(
        stored_bytes("text") if size is None else size.cast("bigint"), F.lit(0)
    )
    sort_cols = [
        F.col(col) if isinstance(col, str) else col for col in (*order_by, size)
    ]
    rows = pack_row(
        docs,
        key=F.struct(*(col.alias(f"by_{i}") for i, col in enumerate(sort_cols))),
        size=size,
    )
    row_sizes = store(rows.drop("row"))
    prefix_sums = PrefixSums(row_sizes)

    midpoint_shard_sql = f"CAST(2 * size_before + size AS decimal(20)) * {shards:d} DIV {2 * max(prefix_sums.total, 1):d}"
    shard = F.least(F.expr(midpoint_shard_sql), F.lit(shards - 1)).cast("int")
    shard_starts = (
        prefix_sums.attach(row_sizes)
        .groupBy(shard.alias("shard"))
        .agg(F.min("rows_before").alias("first_row"))
    )
    sharded_rows = (
        prefix_sums.attach(rows)
        .withColumn("shard", shard)
        .join(F.broadcast(store(shard_starts)), "shard", "left")
    )
    return unpack_row(
        sharded_rows, "size", "shard", slot=F.col("rows_before") - F.col("first_row")
    )
