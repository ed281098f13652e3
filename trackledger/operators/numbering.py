"""Generate gap-free sequential ids at any scale, for use as surrogate keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def assign_sequential_ids(
    df: DataFrame, id_col: str, last_id: int = 0, sorted_by: Sequence[str] = ()
) -> DataFrame:
    """Assign sequential ids starting at ``last_id + 1``. ``df`` must be an untransformed read of Parquet files.

    Each id is derived from the row's index in its file plus the row count of the preceding files. No rows are
    shuffled, and ids are deterministic across task retries. If the data was written in ``sorted_by`` order, the
    ids follow that order.

    The window and the broadcast hold one row per file, which is smaller than Spark's own file listing.
    """
    indexed = df.selectExpr(
        "*", "_metadata.file_path AS _file", "_metadata.row_index AS _index"
    )
    first_row_key = (
        [F.min(F.when(F.col("_index") == 0, F.struct(*sorted_by)))] if sorted_by else []
    )
    preceding_files = Window.orderBy(*first_row_key, "_file").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = indexed.groupBy("_file").agg(
        F.sum(F.count("*")).over(preceding_files).alias("_offset")
    )
    return indexed.join(F.broadcast(offsets), "_file").selectExpr(
        *df.columns, f"{last_id:d}L + coalesce(_offset, 0) + _index + 1 AS {id_col}"
    )
