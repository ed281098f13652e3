"""Read and write the load log, which records the outcome and time of each step (land, copy, merge) per file."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackledger.functions.times import timestamp_ntz_lit
from trackledger.sources.warehouse import Change, Warehouse
from trackledger.tables import LOAD_LOG


def filter_successful_steps(log_df: DataFrame, *steps: str) -> DataFrame:
    """Return the successful log entries for any of ``steps``."""
    return log_df.filter(F.col("step_name").isin(*steps)).filter("outcome = 'ok'")


def get_load_times(log_df: DataFrame) -> DataFrame:
    """Return ``loaded_at`` for each loaded ``file_path``, falling back to the time of its last successful copy."""
    loaded_at = F.expr(
        "coalesce(max(loaded_at), max(logged_at) FILTER (WHERE step_name = 'copy')) AS loaded_at"
    )
    return (
        filter_successful_steps(log_df, "copy", "merge")
        .groupBy("file_path")
        .agg(loaded_at)
    )


def create_file_paths_df(spark: SparkSession, file_paths: Sequence[str]) -> DataFrame:
    """Create a DataFrame with a ``file_path`` column and one row per path."""
    paths = F.lit(list(file_paths)).cast("array<string>")
    return spark.range(1, numPartitions=1).select(F.explode(paths).alias("file_path"))


def log_step(
    txn: Change, step: str, files: DataFrame, run_time: datetime, failed: str = "false"
) -> None:
    """Log ``step`` for each file in ``files``: as failed where the SQL predicate ``failed`` is true, otherwise ok."""
    outcome = f"IF({failed}, 'failed', 'ok') AS outcome"
    loaded_at = (
        "loaded_at"
        if "loaded_at" in files.columns
        else "CAST(NULL AS timestamp_ntz) AS loaded_at"
    )
    entries_df = files.selectExpr("file_path", outcome, loaded_at).coalesce(1)
    txn.append(
        LOAD_LOG,
        entries_df.withColumns(
            {"step_name": F.lit(step), "logged_at": timestamp_ntz_lit(run_time)}
        ),
    )


@contextmanager
def logging_failure(
    warehouse: Warehouse, step: str, files: DataFrame, run_time: datetime
) -> Iterator[None]:
    """If the block raises, commit log entries marking ``step`` as failed for ``files``, then re-raise."""
    try:
        yield
    except Exception:
        with warehouse.change() as txn:
            log_step(txn, step, files, run_time, failed="true")
        raise
