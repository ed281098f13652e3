"""Streaming jobs that read from the landing folder and the staging table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackledger.functions.times import utc_now
from trackledger.model import HISTORY_COLUMNS, EFFECTIVE_START
from trackledger.operators.records import flatten_payloads, filter_valid_records
from trackledger.operators.selection import LATEST_PER_LOAD
from trackledger.operators.temporal import get_current_rows
from trackledger.plans.loading import (
    validate_and_process_files,
    stage_lines,
    prepare_pending_files,
)
from trackledger.plans.merging import merge_batch
from trackledger.plans.tracking import flatten_for_dimension
from trackledger.sources.exports import (
    restore_landing,
    create_scratch_warehouse,
    stream_table,
)
from trackledger.sources.landing import LandingFolder
from trackledger.sources.scratch import Scratch
from trackledger.sources.warehouse import Change, Warehouse
from trackledger.streaming.sink import process_available_batches
from trackledger.tables import LINEAGE_COLUMNS, TRACK_DIM, TRACKS_STAGING, Table

STAGED_CHANGES = Table(
    "streams",
    "staged_changes",
    {
        "track_id": "string",
        **LINEAGE_COLUMNS,
        "row_hash": "string",
        "change_type": "string",
        "track_sk": "bigint",
        "popularity_change": "bigint",
    },
)


def stage_new_files(warehouse: Warehouse, landing: LandingFolder) -> None:
    """Load files that have landed since the last run into staging, rejecting malformed files."""
    _process_pending_files(
        warehouse,
        landing,
        "stage_new_files",
        lambda change, lines_df: stage_lines(change, lines_df, utc_now()),
    )


def merge_new_files(warehouse: Warehouse, landing: LandingFolder) -> None:
    """Merge files that have landed since the last run directly into the dimension.

    Files are applied in load order, so the history does not depend on how many files a run picks up.
    """

    def merge_lines(change: Change, lines_df: DataFrame) -> None:
        run_time = utc_now()
        validate_and_process_files(
            change,
            lines_df,
            run_time,
            lambda batch_df: merge_batch(change, batch_df, run_time, LATEST_PER_LOAD),
        )

    _process_pending_files(warehouse, landing, "merge_new_files", merge_lines)


def _process_pending_files(
    warehouse: Warehouse,
    landing: LandingFolder,
    stream_name: str,
    load_fn: Callable[[Change, DataFrame], object],
) -> None:
    """Call ``load_fn`` with the lines of all complete files not marked as loaded in the load log.

    The file stream delivers each path only once, when it first appears. It therefore misses files that were fixed
    in place or rolled back, and the earlier parts of a previously incomplete file. These files are read directly and
    unioned with the micro-batch, if there is one, so that all files are applied in load order.
    """

    def load_batch(change: Change, lines_df: DataFrame) -> None:
        pending_paths = prepare_pending_files(change, landing)
        parts_df = lines_df.select("file_path", "part").distinct()
        streamed_sizes = dict(
            parts_df.groupBy("file_path").agg(F.sum("part.size")).collect()
        )
        streamed_paths = [
            path
            for path in pending_paths
            if streamed_sizes.get(path) == landing.folder.size(path)
        ]
        missed_df = landing.read(sorted(set(pending_paths) - set(streamed_paths)))
        load_fn(
            change,
            lines_df.filter(F.col("file_path").isin(streamed_paths))
            .drop("part")
            .union(missed_df),
        )

    if not process_available_batches(
        landing.stream(), warehouse, stream_name, load_batch
    ):
        with warehouse.change() as change:
            if pending_paths := prepare_pending_files(change, landing):
                load_fn(change, landing.read(pending_paths))


def flag_staged_changes(warehouse: Warehouse, staged_df: DataFrame) -> None:
    """Append staged records that differ from their track's current dimension row as of stream startup."""
    snapshot = warehouse.snapshot()
    with Scratch(warehouse.spark) as scratch:
        # Materialize to avoid recomputing per micro-batch and so the join can broadcast it or split skewed keys.
        current_df = scratch.keep(
            get_current_rows(snapshot.read(TRACK_DIM)).selectExpr(
                "track_id",
                "track_sk",
                EFFECTIVE_START,
                "row_hash AS current_hash",
                "popularity AS current_popularity",
            )
        )
        change_columns = {
            "change_type": F.expr(
                f"CASE WHEN track_sk IS NULL THEN 'unknown' WHEN loaded_at > {EFFECTIVE_START} THEN 'changed' ELSE 'stale' END"
            ),
            "popularity_change": F.expr("bigint(popularity) - current_popularity"),
        }
        changes_df = (
            filter_valid_records(flatten_for_dimension(snapshot, staged_df))
            .join(current_df, "track_id", "left")
            .filter("NOT row_hash <=> current_hash")
            .withColumns(change_columns)
            .select(*STAGED_CHANGES.columns)
        )
        process_available_batches(
            changes_df,
            warehouse,
            "flag_staged_changes",
            lambda change, batch_df: change.append(STAGED_CHANGES, batch_df),
        )


def stream_files_into_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream an export's landed files into an empty staging table and return per-file counts."""
    warehouse = create_scratch_warehouse(spark)
    stage_new_files(warehouse, restore_landing(spark, data_dir))
    return (
        flatten_payloads(warehouse.read(TRACKS_STAGING))
        .groupBy(*LINEAGE_COLUMNS)
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("count_if(fault IS NULL) AS valid_count"),
            F.expr("count(DISTINCT track_id) AS track_count"),
        )
    )


def stream_files_into_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream an export's landed files into an empty dimension and return the version history."""
    warehouse = create_scratch_warehouse(spark)
    merge_new_files(warehouse, restore_landing(spark, data_dir))
    return warehouse.read(TRACK_DIM).select(*HISTORY_COLUMNS)


def stream_detect_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream an export's staged records and return those that differ from its current dimension rows."""
    warehouse = create_scratch_warehouse(spark, data_dir, TRACK_DIM)
    flag_staged_changes(warehouse, stream_table(spark, data_dir, TRACKS_STAGING))
    return warehouse.read(STAGED_CHANGES)
