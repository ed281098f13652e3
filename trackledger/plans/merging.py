"""SCD Type 2 merge from staging into the track dimension.

Each merge is a single warehouse transaction. Closed and inserted versions, rejected records, log entries and the
staging truncation are committed atomically, so no file is logged or cleared unless its versions are committed.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackledger.model import CURRENT_FLAG, HISTORY_COLUMNS, EFFECTIVE_START, VALIDITY
from trackledger.operators.merge import (
    close_versions,
    detect_changes,
    with_audit_timestamps,
)
from trackledger.operators.numbering import assign_sequential_ids
from trackledger.operators.selection import (
    LATEST_PER_LOAD,
    LATEST_PER_TRACK,
    DedupStrategy,
    ValidationSplit,
    split_by_validity,
)
from trackledger.operators.spreading import broadcast_if_small
from trackledger.plans.heads import (
    mark_closed_heads_fresh,
    get_head_rows,
    refresh_closed_heads,
)
from trackledger.plans.load_log import log_step, filter_successful_steps
from trackledger.plans.loading import (
    Batch,
    validate_and_process_files,
    list_new_files,
    load_files,
)
from trackledger.plans.tracking import flatten_for_dimension
from trackledger.session import run_concurrently
from trackledger.settings import BROADCAST_KEYS
from trackledger.sources.exports import (
    DRY_RUN_TIME,
    adopt,
    restore_landing,
    create_scratch_warehouse,
)
from trackledger.sources.landing import LandingFolder
from trackledger.sources.scratch import Scratch
from trackledger.sources.warehouse import Change, Warehouse
from trackledger.tables import (
    LOAD_LOG,
    QUARANTINE,
    SKIPPED_FILES,
    STALE_RECORDS,
    TRACK_DIM,
    TRACKS_STAGING,
)


class MergeCounts(NamedTuple):
    """Counts of inserted versions, stale records and quarantined records for a merge."""

    added: int = 0
    stale: int = 0
    quarantined: int = 0


def create_tables(warehouse: Warehouse) -> None:
    """Create the daily job's tables, preserving the data in any that already exist."""
    with warehouse.change() as change:
        for table in (
            TRACKS_STAGING,
            LOAD_LOG,
            TRACK_DIM,
            SKIPPED_FILES,
            QUARANTINE,
            STALE_RECORDS,
        ):
            change.create(table)


def merge_batch(
    change: Change, batch: Batch, run_time: datetime, selection: DedupStrategy
) -> MergeCounts:
    """Merge a batch's rows into the dimension and log its files as merged."""
    files_df = batch.files.groupBy("file_path").agg(
        F.max("loaded_at").alias("loaded_at")
    )
    counts, _ = run_concurrently(
        change.spark,
        lambda: merge_rows(change, batch.rows, run_time, selection),
        lambda: log_step(change, "merge", files_df, run_time),
    )
    return counts


def merge_rows(
    change: Change, staged_df: DataFrame, run_time: datetime, selection: DedupStrategy
) -> MergeCounts:
    """Merge rows with the staging schema into the dimension, routing invalid and stale records to reject tables.

    Payloads are parsed once, in a pass that materializes both the deduplicated records and the invalid ones.
    """
    with Scratch(change.spark) as scratch:
        # If another job linked or rewrote the dimension, scan it concurrently for the last key and closed heads.
        # The transaction caches the results.
        validation_split, *_ = run_concurrently(
            change.spark,
            lambda: split_by_validity(
                flatten_for_dimension(change, staged_df), scratch, selection
            ),
            lambda: (change.last_key(TRACK_DIM), refresh_closed_heads(change)),
        )
        (added_count, stale_count), quarantined_count = run_concurrently(
            change.spark,
            lambda: (
                _apply_changes(change, validation_split, scratch, run_time)
                if validation_split.fit_count
                else (0, 0)
            ),
            lambda: (
                change.append(QUARANTINE, validation_split.unfit)
                if validation_split.unfit_count
                else 0
            ),
        )
    return MergeCounts(added_count, stale_count, quarantined_count)


def _apply_changes(
    change: Change,
    validation_split: ValidationSplit,
    scratch: Scratch,
    run_time: datetime,
) -> list[int]:
    """Apply the valid records to the dimension and return the counts of inserted versions and stale records.

    Change detection reads six narrow columns of the current rows, and only files containing a changed track are
    rewritten. For small batches, the track IDs are broadcast to avoid shuffling rows of unrelated tracks.
    """
    incoming_df = validation_split.fit.withColumnRenamed("loaded_at", EFFECTIVE_START)
    should_broadcast = validation_split.fit_count <= BROADCAST_KEYS.of(change.spark)
    heads_df = get_head_rows(change)
    if should_broadcast:
        heads_df = heads_df.join(
            F.broadcast(incoming_df.select("track_id")), "track_id", "left_semi"
        )
    stale_df, versions_df = scratch.keep_apart(
        detect_changes(incoming_df, heads_df), "is_stale"
    )
    return run_concurrently(
        change.spark,
        lambda: (
            0
            if versions_df is None
            else _add_versions(change, versions_df, should_broadcast, run_time)
        ),
        lambda: 0 if stale_df is None else _append_stale_records(change, stale_df),
    )


def _add_versions(
    change: Change, versions_df: DataFrame, should_broadcast: bool, run_time: datetime
) -> int:
    last_key = change.last_key(TRACK_DIM)
    inserts_df = with_audit_timestamps(
        assign_sequential_ids(versions_df, "track_sk", last_key), run_time
    ).drop("file_path")
    start_times_df = versions_df.select("track_id", EFFECTIVE_START)
    start_times_df = F.broadcast(start_times_df) if should_broadcast else start_times_df
    current_df = change.take_out(
        TRACK_DIM, start_times_df.select("track_id"), partitions=["true"]
    )
    change.rewrite(
        TRACK_DIM,
        close_versions(current_df, start_times_df, run_time),
        partitions=[],
        added=inserts_df,
    )
    mark_closed_heads_fresh(change)
    return change.last_key(TRACK_DIM) - last_key


def _append_stale_records(change: Change, stale_df: DataFrame) -> int:
    return change.append(
        STALE_RECORDS,
        stale_df.withColumnRenamed(EFFECTIVE_START, "loaded_at").select(
            *STALE_RECORDS.columns
        ),
    )


def consume_staging(
    change: Change, run_time: datetime, selection: DedupStrategy = LATEST_PER_TRACK
) -> MergeCounts:
    """Merge all staged records, then truncate the staging table."""
    if not change.has_files(TRACKS_STAGING):
        return MergeCounts()
    counts = merge_batch(
        change, Batch.staged(change.read(TRACKS_STAGING)), run_time, selection
    )
    change.clear(TRACKS_STAGING)
    return counts


def merge_staging(
    warehouse: Warehouse,
    run_time: datetime,
    selection: DedupStrategy = LATEST_PER_TRACK,
) -> MergeCounts:
    """Merge all staged records and commit the result. Nothing is committed if staging is empty."""
    with warehouse.change() as change:
        return consume_staging(change, run_time, selection)


def load_and_merge(
    warehouse: Warehouse,
    landing: LandingFolder,
    run_time: datetime,
    selection: DedupStrategy = LATEST_PER_LOAD,
) -> MergeCounts:
    """Load and merge a backlog of landed files, producing the same history as one run per load."""
    load_files(warehouse, landing, run_time)
    return merge_staging(warehouse, run_time, selection)


def resume(
    warehouse: Warehouse, landing: LandingFolder, run_time: datetime
) -> MergeCounts:
    """Merge all landed or staged files that are not logged as merged.

    Unmerged files are reread even if already staged, because they may have been overwritten since.
    """
    with warehouse.change() as change:
        merged_files_df = broadcast_if_small(
            filter_successful_steps(change.read(LOAD_LOG), "merge").select("file_path")
        )
        staged_batch = Batch.staged(
            change.read(TRACKS_STAGING).join(merged_files_df, "file_path", "left_anti")
        )
        counts = validate_and_process_files(
            change,
            landing.read(list_new_files(landing, merged_files_df)),
            run_time,
            lambda landed_batch: merge_batch(
                change, staged_batch.union(landed_batch), run_time, LATEST_PER_TRACK
            ),
        )
        change.clear(TRACKS_STAGING)
        return counts


def merge_staging_into_dimension(
    spark: SparkSession, data_dir: str, run_time: datetime = DRY_RUN_TIME
) -> DataFrame:
    """Merge an export's staged records and return the updated dimension."""
    warehouse = create_scratch_warehouse(spark, data_dir, TRACKS_STAGING, TRACK_DIM)
    merge_staging(warehouse, run_time)
    return warehouse.read(TRACK_DIM)


def stale_staged_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge an export's staged records and return the late-arriving changes, which require a restatement."""
    warehouse = create_scratch_warehouse(spark, data_dir, TRACKS_STAGING, TRACK_DIM)
    merge_staging(warehouse, DRY_RUN_TIME)
    return warehouse.read(STALE_RECORDS)


def create_tables_and_first_load(
    spark: SparkSession, data_dir: str, run_time: datetime = DRY_RUN_TIME
) -> DataFrame:
    """Initialize a new warehouse, merge an export's staged records into it and return the dimension."""
    warehouse = create_scratch_warehouse(spark)
    create_tables(warehouse)
    adopt(warehouse, data_dir, [TRACKS_STAGING])
    merge_staging(warehouse, run_time)
    return warehouse.read(TRACK_DIM)


def load_and_merge_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge an export's landed files into its dimension in load order and return the history."""
    warehouse = create_scratch_warehouse(spark, data_dir, TRACK_DIM)
    load_and_merge(warehouse, restore_landing(spark, data_dir), DRY_RUN_TIME)
    return warehouse.read(TRACK_DIM).select(*HISTORY_COLUMNS)


def resume_after_stopped_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume an export's interrupted runs and return the main columns of the history."""
    warehouse = create_scratch_warehouse(
        spark, data_dir, TRACKS_STAGING, LOAD_LOG, TRACK_DIM
    )
    resume(warehouse, restore_landing(spark, data_dir), DRY_RUN_TIME)
    return warehouse.read(TRACK_DIM).select(
        "track_id", "track_name", "popularity", "album_id", "row_hash", *VALIDITY
    )


def publish_dimension_atomically(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a merge interrupted just before commit, rerun it, and return the counts readers see at each stage."""
    warehouse = create_scratch_warehouse(spark, data_dir, TRACKS_STAGING, TRACK_DIM)
    snapshots = {"before": warehouse.read(TRACK_DIM)}

    uncommitted_change = warehouse.begin()
    consume_staging(uncommitted_change, DRY_RUN_TIME)
    snapshots["after_stop"] = warehouse.read(TRACK_DIM)

    merge_staging(warehouse, DRY_RUN_TIME)
    snapshots["after_restart"] = warehouse.read(TRACK_DIM)
    snapshots["previous"] = warehouse.snapshot(uncommitted_change.version).read(
        TRACK_DIM
    )

    count_exprs = (
        "count(*) AS row_count",
        f"count_if({CURRENT_FLAG}) AS flagged_count",
        "count(DISTINCT track_id) AS track_count",
    )
    return reduce(
        DataFrame.union,
        (
            df.selectExpr(f"'{name}' AS moment", *count_exprs)
            for name, df in snapshots.items()
        ),
    )
