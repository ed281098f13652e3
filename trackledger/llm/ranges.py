"""Deterministic range partitioning for a total order over any number of rows.

Spark's built-in range partitioning resamples on every run, so two passes over the same rows would not produce the
same partitions. Here the boundary keys are sampled by hash, and each row is assigned to a range by binary search.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from trackledger.llm.frames import get_shuffle_partitions, store

# Maximum number of boundary keys to collect, which also limits the size of any table with one row per range.
MAX_RANGES = 1 << 17
# Ranges vary in size and are hash-partitioned; using several per partition keeps the partitions balanced.
_RANGES_PER_PARTITION = 16


def compute_range_id(sample_df: DataFrame, every: int = 1) -> tuple[Column, int]:
    """Return an expression for the zero-based range ID of the struct column ``key``, and the number of ranges.

    Every ``every``-th distinct key in ``sample_df`` starts a range.
    """
    keys_df = (
        sample_df.select("key")
        .distinct()
        .orderBy(F.xxhash64("key"), "key")
        .limit(MAX_RANGES)
    )
    boundary_keys = F.filter(
        F.sort_array(F.collect_list("key")), lambda _, i: (i + 1) % every == 0
    )
    bounds_json, n_bounds = keys_df.agg(
        F.to_json(boundary_keys), F.size(boundary_keys)
    ).first()
    bounds = F.sort_array(
        F.from_json(F.lit(bounds_json), ArrayType(sample_df.schema["key"].dataType))
    )
    steps = F.lit([1 << bit for bit in range(n_bounds.bit_length(), -1, -1)])

    def advance_search(range_id: Column, step: Column) -> Column:
        return F.when(
            F.get(bounds, range_id + step - 1) <= F.col("key"), range_id + step
        ).otherwise(range_id)

    return F.aggregate(steps, F.lit(0), advance_search), n_bounds + 1


class PrefixSums:
    """Running totals of ``size`` ordered by the struct ``key``, without moving all rows to a single task.

    ``sizes_df`` is a materialized DataFrame with these two columns. Per-range totals are accumulated into one offset
    per range, which is added to a window sum within the range. The result does not depend on the range boundaries.
    """

    def __init__(self, sizes_df: DataFrame):
        n_rows, self.total = sizes_df.agg(
            F.count("*"), F.coalesce(F.sum("size"), F.lit(0))
        ).first()
        target_ranges = min(
            _RANGES_PER_PARTITION * get_shuffle_partitions(sizes_df.sparkSession),
            MAX_RANGES,
        )
        self._range, _ = compute_range_id(
            sizes_df.filter(F.xxhash64("key") % (n_rows // target_ranges + 1) == 0)
        )
        preceding_window = Window.orderBy("range").rowsBetween(
            Window.unboundedPreceding, -1
        )
        grouped_by_range = sizes_df.withColumn("range", self._range).groupBy("range")
        self._offsets = store(
            grouped_by_range.agg(
                F.coalesce(F.sum(F.count("*")).over(preceding_window), F.lit(0)).alias(
                    "rows_before"
                ),
                F.coalesce(F.sum(F.sum("size")).over(preceding_window), F.lit(0)).alias(
                    "size_before"
                ),
            )
        )

    def attach(self, df: DataFrame) -> DataFrame:
        """Add ``rows_before`` and ``size_before`` to ``df``, which must be ``sizes_df`` or its source DataFrame."""
        running_window = (
            Window.partitionBy("range")
            .orderBy("key")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        prefix_sums = {
            "rows_before": F.col("rows_before")
            + F.row_number().over(running_window)
            - 1,
            "size_before": F.col("size_before")
            + F.sum("size").over(running_window)
            - F.col("size"),
        }
        with_offsets_df = df.withColumn("range", self._range).join(
            F.broadcast(self._offsets), "range", "left"
        )
        return with_offsets_df.withColumns(prefix_sums).drop("range")
