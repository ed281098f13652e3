"""Top-N selection and deduplication by key.

A rank filter directly on a window is planned as a group limit on both sides of the shuffle: every input task
emits at most ``n`` rows per key. A skewed key is therefore reduced on the map side and never concentrated
in one task. Unlike ``max_by`` on a struct, this also lets Spark prune unused columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key ordered by ``order_cols``, with the 1-based row number as ``place``."""
    ranked_df = df.withColumn(
        "place", F.row_number().over(Window.partitionBy(*key_cols).orderBy(*order_cols))
    )
    return ranked_df.filter(f"place <= {n:d}")


def newest(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row in descending ``order_cols`` order with nulls last."""
    return top_n_per_key(df, key_cols, [F.desc(name) for name in order_cols], 1).drop(
        "place"
    )


def deduplicate_where(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str], condition: Column
) -> DataFrame:
    """Deduplicate rows matching ``condition`` as ``newest`` does and keep all other rows, in a single pass.

    A non-matching row is ranked only against tied rows from its own input partition, so it always ranks first.
    Matching rows get a unique tiebreaker, so exact duplicates are also dropped before the shuffle.
    """
    helper_cols = {
        "_apart": F.when(~condition, F.struct(F.spark_partition_id(), *order_cols)),
        "_copy": F.when(condition, F.monotonically_increasing_id()),
    }
    window = Window.partitionBy(*key_cols, "_apart").orderBy(
        *map(F.desc, order_cols), "_copy"
    )
    return (
        df.withColumns(helper_cols)
        .withColumn("place", F.rank().over(window))
        .filter("place = 1")
        .drop("place", *helper_cols)
    )
