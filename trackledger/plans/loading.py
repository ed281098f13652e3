"""Load landed files into staging and clear staged rows once they are merged."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime
from typing import NamedTuple, TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackledger.model import ATTRIBUTE_NAMES
from trackledger.operators.lines import (
    compute_file_statuses,
    summarize_lines,
    staged_rows,
)
from trackledger.operators.records import (
    flatten_payloads,
    filter_valid_records,
    with_track_id,
)
from trackledger.operators.spreading import broadcast_if_small
from trackledger.plans.load_log import (
    log_step,
    create_file_paths_df,
    filter_successful_steps,
)
from trackledger.session import run_concurrently
from trackledger.sources.exports import (
    DRY_RUN_TIME,
    read_table,
    restore_landing,
    create_scratch_warehouse,
)
from trackledger.sources.landing import LandingFolder
from trackledger.sources.scratch import Scratch
from trackledger.sources.warehouse import Change, Snapshot, Warehouse
from trackledger.tables import (
    ATTRIBUTE_COLUMNS,
    LANDED_LINES,
    LOAD_LOG,
    QUARANTINE,
    SKIPPED_FILES,
    STALE_RECORDS,
    TRACKS_STAGING,
    Table,
)

LANDING_ARCHIVE = Table(
    "archive",
    "landed_tracks",
    {
        "load_date": "date",
        **ATTRIBUTE_COLUMNS,
        "copies": "bigint",
        "first_file_path": "string",
    },
    required=("load_date", "track_id"),
    partition_by="load_date",
)

_LOAD_KEY = ["file_path", "loaded_at"]
_SUPERSEDED_METADATA_KEY = "superseded_files"

Taken = TypeVar("Taken")


class Batch(NamedTuple):
    """Rows in the staging schema, plus a cheap-to-read DataFrame of their ``file_path`` and ``loaded_at``."""

    rows: DataFrame
    files: DataFrame

    @classmethod
    def staged(cls, staged_df: DataFrame) -> Batch:
        return cls(staged_df, staged_df.select(*_LOAD_KEY))

    def union(self, other: Batch) -> Batch:
        return Batch(self.rows.unionByName(other.rows), self.files.union(other.files))


def get_loaded_files(snapshot: Snapshot) -> DataFrame:
    """Return the ``file_path`` of each file that is in staging or logged as copied or merged."""
    logged_df = filter_successful_steps(
        snapshot.read(LOAD_LOG), "copy", "merge"
    ).select("file_path")
    return logged_df.union(snapshot.read(TRACKS_STAGING).select("file_path")).distinct()


def list_new_files(
    landing: LandingFolder, known_files_df: DataFrame, prefix: str = ""
) -> list[str]:
    """List the landed files under ``prefix`` that are not in ``known_files_df``.

    Only one path per run is collected to the driver.
    """
    paths_df = (
        known_files_df.select("file_path")
        .filter(F.col("file_path").startswith(prefix))
        .distinct()
    )
    return landing.files(prefix, without={row.file_path for row in paths_df.collect()})


def mark_superseded(warehouse: Warehouse, file_paths: Sequence[str]) -> None:
    """Mark files that are about to be re-landed, so that the next load replaces their staged rows.

    The marker is committed before landing, so it persists even if the job is interrupted.
    """
    with warehouse.change() as txn:
        if txn.has_files(TRACKS_STAGING):
            staged_df = (
                txn.read(TRACKS_STAGING)
                .select("file_path")
                .filter(F.col("file_path").isin(list(file_paths)))
            )
            if staged_paths := {
                file_path for (file_path,) in staged_df.distinct().collect()
            }:
                txn.notes[_SUPERSEDED_METADATA_KEY] = sorted(
                    staged_paths.union(txn.notes.get(_SUPERSEDED_METADATA_KEY, []))
                )


def prepare_pending_files(
    txn: Change, landing: LandingFolder, prefix: str = ""
) -> list[str]:
    """Revert earlier loads of superseded files within ``txn`` and return the files to load under ``prefix``."""
    superseded_paths = txn.notes.get(_SUPERSEDED_METADATA_KEY, [])
    if reload_paths := [
        path
        for path in superseded_paths
        if path.startswith(prefix) and landing.is_whole(path)
    ]:
        txn.notes[_SUPERSEDED_METADATA_KEY] = [
            path for path in superseded_paths if path not in reload_paths
        ]
        files_df = create_file_paths_df(txn.spark, reload_paths)
        delete_file_rows(txn, TRACKS_STAGING, files_df)
        reset_merge_state(txn, files_df, entries="outcome = 'ok'")
    if not txn.has_files(LOAD_LOG) and not txn.has_files(TRACKS_STAGING):
        return landing.files(prefix)
    return list_new_files(landing, get_loaded_files(txn), prefix)


def delete_file_rows(
    txn: Change, table: Table, files_df: DataFrame, predicate: str = "true"
) -> None:
    """Delete the rows of ``table`` whose ``file_path`` is in ``files_df`` and that match the SQL ``predicate``."""
    if txn.has_files(table):
        delete_condition = F.expr(f"file_path = forgotten_path AND {predicate}")
        remaining_df = txn.take_out(table, files_df).join(
            files_df.toDF("forgotten_path"), delete_condition, "left_anti"
        )
        txn.rewrite(table, remaining_df, partitions=[])


def reset_merge_state(txn: Change, files_df: DataFrame, entries: str = "true") -> None:
    """Delete the files' copy and merge log entries and rejected records, so that re-merging adds no duplicates.

    ``entries`` is a SQL predicate that restricts which log entries are deleted.
    """
    run_concurrently(
        txn.spark,
        lambda: delete_file_rows(
            txn, LOAD_LOG, files_df, f"step_name IN ('copy', 'merge') AND {entries}"
        ),
        lambda: delete_file_rows(txn, QUARANTINE, files_df),
        lambda: delete_file_rows(txn, STALE_RECORDS, files_df),
    )


def validate_and_process_files(
    txn: Change,
    lines_df: DataFrame,
    run_time: datetime,
    process_batch: Callable[[Batch], Taken],
) -> Taken:
    """Validate and log the files in ``lines_df``, passing those with no malformed lines to ``process_batch``.

    A skipped file is revalidated on every load, since it may have been re-landed, but is reported only once.
    """
    with Scratch(txn.spark) as scratch:
        summary_df = scratch.keep(summarize_lines(lines_df))
        statuses_df = compute_file_statuses(summary_df)
        reported_df = (
            txn.read(SKIPPED_FILES)
            .select(*_LOAD_KEY)
            .withColumn("is_skipped", F.lit(True))
        )
        unreported_df = statuses_df.join(
            reported_df, [*_LOAD_KEY, "is_skipped"], "left_anti"
        )
        malformed_df = (
            summary_df.filter("broken_line IS NOT NULL")
            .join(unreported_df, "file_path")
            .select(*SKIPPED_FILES.columns)
        )
        result, *_ = run_concurrently(
            txn.spark,
            lambda: process_batch(
                Batch(
                    staged_rows(lines_df, statuses_df),
                    statuses_df.filter("NOT is_skipped").select(*_LOAD_KEY),
                )
            ),
            lambda: txn.append(SKIPPED_FILES, malformed_df),
            lambda: log_step(txn, "copy", unreported_df, run_time, failed="is_skipped"),
        )
        return result


def stage_lines(txn: Change, lines_df: DataFrame, run_time: datetime) -> int:
    """Append the raw lines of well-formed files to staging and return the number of rows added."""
    return validate_and_process_files(
        txn, lines_df, run_time, lambda batch: txn.append(TRACKS_STAGING, batch.rows)
    )


def load_files(
    warehouse: Warehouse, landing: LandingFolder, run_time: datetime, prefix: str = ""
) -> int:
    """Stage the landed files under ``prefix`` that are not loaded yet. No other file is opened."""
    with warehouse.change() as txn:
        pending_paths = prepare_pending_files(txn, landing, prefix)
        return (
            stage_lines(txn, landing.read(pending_paths), run_time)
            if pending_paths
            else 0
        )


def clear_consumed(warehouse: Warehouse) -> None:
    """Delete staged rows whose file was merged at or after their load time, keeping all pending rows."""
    with warehouse.change() as txn:
        merges_df = filter_successful_steps(txn.read(LOAD_LOG), "merge").selectExpr(
            "file_path AS merged_path", "logged_at"
        )
        latest_merges_df = broadcast_if_small(
            merges_df.groupBy("merged_path").agg(F.max("logged_at").alias("merged_at"))
        )
        is_merged = F.expr("file_path = merged_path AND loaded_at <= merged_at")
        staged_df = txn.read(TRACKS_STAGING)
        if not staged_df.join(latest_merges_df, is_merged, "left_semi").isEmpty():
            txn.rewrite(
                TRACKS_STAGING, staged_df.join(latest_merges_df, is_merged, "left_anti")
            )


def archive_landed_records(warehouse: Warehouse, lines_df: DataFrame) -> int:
    """Archive the valid records of landed files as typed, deduplicated rows partitioned by load date.

    ``lines_df`` must include every file for the dates it covers, because those partitions are overwritten.
    Other partitions are unchanged.
    """
    with warehouse.change() as txn:
        records_df = filter_valid_records(
            flatten_payloads(
                staged_rows(lines_df, compute_file_statuses(summarize_lines(lines_df)))
            )
        )
        deduplicated_df = records_df.groupBy(
            F.to_date("loaded_at").alias("load_date"), *ATTRIBUTE_NAMES
        ).agg(F.count("*").alias("copies"), F.min("file_path").alias("first_file_path"))
        return txn.replace_partitions(
            LANDING_ARCHIVE, deduplicated_df.hint("rebalance", "load_date")
        )


def copy_files_into_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load an export's landed files into an empty staging table and return its rows with track ID and row hash."""
    warehouse = create_scratch_warehouse(spark)
    load_files(warehouse, restore_landing(spark, data_dir), DRY_RUN_TIME)
    return flatten_payloads(warehouse.read(TRACKS_STAGING)).select(
        *_LOAD_KEY, "raw_track_data", "track_id", "row_hash"
    )


def skipped_file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load an export's landed files and return the malformed lines that must be fixed for skipped files to load."""
    warehouse = create_scratch_warehouse(spark)
    load_files(warehouse, restore_landing(spark, data_dir), DRY_RUN_TIME)
    return warehouse.read(SKIPPED_FILES)


def append_files_by_path(
    spark: SparkSession, data_dir: str, prefix: str = "raw/tracks/tracks_202407"
) -> DataFrame:
    """Append the landed files under ``prefix`` to an export's staging table and return one row per staged load."""
    warehouse = create_scratch_warehouse(spark, data_dir, TRACKS_STAGING)
    existing_files_df = (
        warehouse.read(TRACKS_STAGING)
        .selectExpr("file_path", "true AS was_held")
        .distinct()
    )
    load_files(
        warehouse, restore_landing(spark, data_dir, prefix), DRY_RUN_TIME, prefix
    )
    return (
        with_track_id(warehouse.read(TRACKS_STAGING))
        .groupBy(*_LOAD_KEY)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("track_id").alias("track_count"),
        )
        .join(existing_files_df, "file_path", "left")
        .selectExpr(
            *_LOAD_KEY, "row_count", "track_count", "was_held IS NULL AS appended"
        )
    )


def clear_merged_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clear merged rows from an export's staging table and return the removed and remaining row counts per load."""
    warehouse = create_scratch_warehouse(spark, data_dir, TRACKS_STAGING, LOAD_LOG)
    before_df = warehouse.read(TRACKS_STAGING).selectExpr(
        *_LOAD_KEY, "false AS is_left"
    )
    clear_consumed(warehouse)
    after_df = warehouse.read(TRACKS_STAGING).selectExpr(*_LOAD_KEY, "true AS is_left")
    return (
        before_df.union(after_df)
        .groupBy(*_LOAD_KEY)
        .agg(
            F.expr("count_if(NOT is_left) - count_if(is_left) AS rows_removed"),
            F.expr("count_if(is_left) AS rows_left"),
        )
    )


def compact_landing_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive an export's landed files and return the archive table."""
    warehouse = create_scratch_warehouse(spark)
    archive_landed_records(warehouse, read_table(spark, data_dir, LANDED_LINES))
    return warehouse.read(LANDING_ARCHIVE)
