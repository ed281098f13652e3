"""Ordered window functions with skew handling for keys that have too many rows for one task.

``apply_with_skew_handling`` detects these hot keys by sampling. All other keys use a regular window. Hot-key
rows are range-partitioned into slices across the cluster; each slice is windowed independently, and values that
cross slice boundaries come from one summary row per slice. Both paths produce the same result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackledger.settings import HOT_KEY_ROWS
from trackledger.sources.scratch import materialize

_SAMPLED_ROWS_PER_HOT_KEY = 500
_MAX_COLLECTED_KEYS = 100
# Size slices at a fraction of task capacity, because hash partitioning assigns several slices to some tasks.
_SLICES_PER_FULL_TASK = 4


@dataclass(frozen=True)
class KeyedWindow:
    """A window partitioned by the non-null ``key`` columns and ordered by ``by``, which must have no ties."""

    key: Sequence[str]
    by: Sequence[str]

    def scan(
        self,
        df: DataFrame,
        previous: Sequence[str] = (),
        following: Sequence[str] = (),
        highest: Sequence[str] = (),
    ) -> DataFrame:
        """Add the 1-based row number ``place`` and the requested lag, lead and running maximum columns.

        ``previous`` and ``following`` become structs of those columns from adjacent rows, null at partition bounds.
        Each name in ``highest`` adds ``highest_<name>``: the running maximum up to and including the current row.
        """
        window = Window.partitionBy(*self.key).orderBy(*self.by)
        window_cols = {"place": F.row_number().over(window).cast("bigint")}
        if previous:
            window_cols["previous"] = F.lag(F.struct(*previous)).over(window)
        if following:
            window_cols["following"] = F.lead(F.struct(*following)).over(window)
        for name in highest:
            window_cols[f"highest_{name}"] = F.max(name).over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            )
        return df.withColumns(window_cols)


@dataclass(frozen=True)
class _RangePartitionedWindow(KeyedWindow):
    """A window whose scan distributes rows across ``tasks`` tasks, regardless of key cardinality."""

    tasks: int

    def scan(
        self,
        df: DataFrame,
        previous: Sequence[str] = (),
        following: Sequence[str] = (),
        highest: Sequence[str] = (),
    ) -> DataFrame:
        # Each output file is one slice. Materializing keeps the slices stable across task retries.
        sorted_df = df.repartitionByRange(
            self.tasks, *self.key, *self.by
        ).sortWithinPartitions(*self.key, *self.by)
        sliced_df = materialize(sorted_df).withColumn(
            "_slice", F.xxhash64("_metadata.file_name")
        )
        slice_key = [*self.key, "_slice"]
        sort_key = F.struct(*self.by)
        slice_window = Window.partitionBy(*self.key).orderBy(F.min(sort_key))
        preceding_slices = slice_window.rowsBetween(Window.unboundedPreceding, -1)

        boundary_aggs = {"place": F.sum(F.count("*")).over(preceding_slices)}
        merge_exprs = {"place": "place + coalesce(_beyond_place, 0)"}
        if previous:
            boundary_aggs["previous"] = F.lag(
                F.max_by(F.struct(*previous), sort_key)
            ).over(slice_window)
            merge_exprs["previous"] = "coalesce(previous, _beyond_previous)"
        if following:
            boundary_aggs["following"] = F.lead(
                F.min_by(F.struct(*following), sort_key)
            ).over(slice_window)
            merge_exprs["following"] = "coalesce(following, _beyond_following)"
        for name in highest:
            boundary_aggs[f"highest_{name}"] = F.max(F.max(name)).over(preceding_slices)
            merge_exprs[f"highest_{name}"] = (
                f"greatest(highest_{name}, _beyond_highest_{name})"
            )

        summary_df = sliced_df.groupBy(*slice_key).agg(
            *(agg.alias(f"_beyond_{name}") for name, agg in boundary_aggs.items())
        )
        return (
            KeyedWindow(slice_key, self.by)
            .scan(
                sliced_df.repartition(self.tasks, *slice_key),
                previous,
                following,
                highest,
            )
            .join(summary_df, slice_key)
            .withColumns({name: F.expr(sql) for name, sql in merge_exprs.items()})
            .drop("_slice", *(f"_beyond_{name}" for name in boundary_aggs))
        )


class HotKeySplit(NamedTuple):
    """Non-skewed rows, hot-key rows (if any), and the number of tasks needed for the hot keys."""

    usual: DataFrame
    hot: DataFrame | None = None
    hot_tasks: int = 0


def split_hot_keys(
    df: DataFrame, key_cols: Sequence[str], source: DataFrame | None = None
) -> HotKeySplit:
    """Split ``df`` into non-skewed rows and hot-key rows.

    Hot keys are detected by sampling, which affects only a key's execution path. Pass ``source`` to sample it
    instead when ``df`` is expensive to compute and derives from a table with the same keys.
    """
    spark = df.sparkSession
    threshold = HOT_KEY_ROWS.of(spark)
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / threshold)
    sample_df = (
        (df if source is None else source)
        .select(*key_cols)
        .dropna()
        .sample(fraction, seed=0)
    )
    hot_keys_df = (
        sample_df.groupBy(*key_cols)
        .agg((F.count("*") / (threshold * fraction)).alias("full_tasks"))
        .filter("full_tasks > 1")
    )
    max_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    collected_keys = hot_keys_df.take(_MAX_COLLECTED_KEYS + 1)
    if not collected_keys:
        return HotKeySplit(df)
    if len(key_cols) > 1 or len(collected_keys) > _MAX_COLLECTED_KEYS:
        hot_keys_df = materialize(hot_keys_df.select(*key_cols))
        splits = (
            df.join(hot_keys_df, list(key_cols), how).select(*df.columns)
            for how in ("left_anti", "left_semi")
        )
        return HotKeySplit(*splits, max_tasks)
    # Unlike a join, this filter is pushed down to the scan, so each side computes only its own rows.
    is_hot = F.col(key_cols[0]).isin([value for value, _ in collected_keys])
    num_tasks = int(
        sum(full_tasks for _, full_tasks in collected_keys) * _SLICES_PER_FULL_TASK
    )
    return HotKeySplit(
        df.filter(~is_hot | F.isnull(key_cols[0])),
        df.filter(is_hot),
        min(num_tasks, max_tasks),
    )


def apply_with_skew_handling(
    df: DataFrame,
    window: KeyedWindow,
    transform: Callable[[DataFrame, KeyedWindow], DataFrame],
    source: DataFrame | None = None,
) -> DataFrame:
    """Apply a per-key ``transform`` built on ``KeyedWindow.scan``, splitting hot keys so no task is overloaded."""
    regular_df, hot_df, num_tasks = split_hot_keys(df, window.key, source)
    result_df = transform(regular_df, window)
    return (
        result_df
        if hot_df is None
        else result_df.unionByName(
            transform(hot_df, _RangePartitionedWindow(window.key, window.by, num_tasks))
        )
    )


def with_lag_and_lead(
    df: DataFrame,
    window: KeyedWindow,
    previous: Sequence[str] = (),
    following: Sequence[str] = (),
) -> DataFrame:
    """Run a single ``KeyedWindow.scan`` with skew handling."""
    return apply_with_skew_handling(
        df,
        window,
        lambda split_df, split_window: split_window.scan(split_df, previous, following),
    )
