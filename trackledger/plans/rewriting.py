"""Jobs that rewrite the dimension's history: repair, restate, roll back, and change the tracked attributes."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackledger.functions.hashing import row_hash
from trackledger.functions.times import timestamp_ntz_lit
from trackledger.model import (
    END,
    CURRENT_FLAG,
    HISTORY_COLUMNS,
    EFFECTIVE_START,
    TRACKED_COLUMNS,
    VALIDITY,
    VERSION_NUMBER,
)
from trackledger.operators.history import (
    build_history,
    collapse_unchanged_rows,
    version_number,
)
from trackledger.operators.merge import with_audit_timestamps
from trackledger.operators.numbering import assign_sequential_ids
from trackledger.operators.ordering import KeyedWindow, apply_with_skew_handling
from trackledger.operators.records import flatten_records, filter_valid_records
from trackledger.operators.spreading import broadcast_if_small
from trackledger.operators.temporal import history_window
from trackledger.plans.load_log import get_load_times
from trackledger.plans.loading import reset_merge_state
from trackledger.plans.maintenance import require_full_history
from trackledger.plans.tracking import set_tracked_attributes, tracked_attributes
from trackledger.sources.exports import (
    DRY_RUN_TIME,
    read_table,
    create_scratch_warehouse,
)
from trackledger.sources.scratch import Scratch, cached
from trackledger.sources.warehouse import Warehouse
from trackledger.tables import LOAD_LOG, TRACK_DIM, TRACK_RECORDS, Table

COLLAPSED_VERSIONS = Table(
    "audit", "folded_versions", {"track_sk": "bigint", "merged_rows": "bigint"}
)

_SCD_METADATA_COLUMNS = (END, CURRENT_FLAG, VERSION_NUMBER)


def repair(warehouse: Warehouse, run_time: datetime) -> None:
    """Rebuild end times, current flags and version numbers from start times and hashes, which survive a faulty merge.

    Rows with the same track and start time are deduplicated to the last one written. Rows with the same hash as
    the preceding row are dropped.
    """
    with warehouse.change() as change:
        history_df = build_history(
            _snapshot_scd_metadata(require_full_history(change)),
            ["track_id"],
            EFFECTIVE_START,
            ["row_hash"],
            ["track_sk"],
        )
        change.rewrite(TRACK_DIM, _refresh_updated_at(history_df, run_time))


def restate(warehouse: Warehouse, records: DataFrame, run_time: datetime) -> None:
    """Merge fetched records into the history chronologically, instead of rejecting late-arriving ones as stale.

    A dimension row counts as an observation at its start time and takes precedence over records with the same
    timestamp. Retained rows keep their surrogate keys; versions created from records get new ones.
    """
    with warehouse.change() as change, Scratch(warehouse.spark) as scratch:
        dimension_df = require_full_history(change)
        valid_df = filter_valid_records(
            flatten_records(records, tracked_attributes(change))
        )
        combined_df = _snapshot_scd_metadata(dimension_df).unionByName(
            valid_df.withColumnRenamed("run_at", EFFECTIVE_START),
            allowMissingColumns=True,
        )
        track_ids_df = dimension_df.select("track_id").union(records.select("id"))
        history_df = build_history(
            combined_df,
            ["track_id"],
            EFFECTIVE_START,
            ["row_hash"],
            ["track_sk", "record_no"],
            source=track_ids_df,
        )
        versions_df = (
            _refresh_updated_at(history_df, run_time)
            .drop("record_no")
            .withColumn("is_added", F.isnull("track_sk"))
        )
        inserts_df, retained_df = scratch.keep_apart(versions_df, "is_added")
        if inserts_df is not None:
            unkeyed_df = with_audit_timestamps(inserts_df.drop("track_sk"), run_time)
            inserts_df = assign_sequential_ids(
                unkeyed_df, "track_sk", change.last_key(TRACK_DIM)
            )
        change.rewrite(
            TRACK_DIM,
            dimension_df.limit(0) if retained_df is None else retained_df,
            added=inserts_df,
        )


def roll_back(warehouse: Warehouse, cutoff: datetime, run_time: datetime) -> None:
    """Roll back all loads after ``cutoff``: delete the versions they inserted and reopen those they closed.

    Files are selected by load time, regardless of when they were merged. Their copy and merge log entries and their
    quarantined and stale records are removed, so the next load or stream reprocesses them as new files.
    """
    with warehouse.change() as change:
        closed_after_cutoff = F.col(END) > timestamp_ntz_lit(cutoff)
        reopen_values = {
            END: F.lit(None),
            CURRENT_FLAG: F.lit(True),
            "updated_at": timestamp_ntz_lit(run_time),
        }
        retained_df = require_full_history(change, since=cutoff).filter(
            F.col(EFFECTIVE_START) <= timestamp_ntz_lit(cutoff)
        )
        rollback_columns = {
            name: F.when(closed_after_cutoff, value).otherwise(F.col(name))
            for name, value in reopen_values.items()
        }
        change.rewrite(TRACK_DIM, retained_df.withColumns(rollback_columns))
        if change.has_files(LOAD_LOG):
            later_loads_df = get_load_times(change.read(LOAD_LOG)).filter(
                F.col("loaded_at") > timestamp_ntz_lit(cutoff)
            )
            reset_merge_state(
                change, broadcast_if_small(later_loads_df.select("file_path"))
            )


def stop_tracking(
    warehouse: Warehouse, attributes: Sequence[str], run_time: datetime
) -> None:
    """Exclude ``attributes`` from the row hash and collapse consecutive versions whose hashes now match.

    A collapsed version keeps its first row, with the end time, current flag and ``attributes`` of its last row.
    Later merges into this warehouse use the same hash columns.
    """
    unknown_attributes = sorted(set(attributes) - set(TRACKED_COLUMNS))
    if unknown_attributes:
        raise ValueError(
            f"{unknown_attributes} are not among the tracked attributes {TRACKED_COLUMNS}"
        )
    last_value_columns = [END, CURRENT_FLAG, *attributes]

    def collapse_versions(df: DataFrame, window: KeyedWindow) -> DataFrame:
        return window.scan(
            collapse_unchanged_rows(df, window, ["row_hash"], last_value_columns)
        )

    with warehouse.change() as change:
        hash_columns = [
            name for name in tracked_attributes(change) if name not in attributes
        ]
        dimension_df = require_full_history(change)
        versions_df = (
            apply_with_skew_handling(
                dimension_df.withColumn("row_hash", row_hash(hash_columns)),
                history_window(),
                collapse_versions,
            )
            .withColumns({name: F.col(f"last.{name}") for name in last_value_columns})
            .withColumns(
                {
                    VERSION_NUMBER: version_number("place"),
                    "updated_at": timestamp_ntz_lit(run_time),
                }
            )
            .selectExpr(*dimension_df.columns, "stretch_rows AS merged_rows")
        )
        with cached(versions_df):
            change.rewrite(TRACK_DIM, versions_df.drop("merged_rows"))
            change.replace(
                COLLAPSED_VERSIONS, versions_df.select(*COLLAPSED_VERSIONS.columns)
            )
        set_tracked_attributes(change, hash_columns)


def _snapshot_scd_metadata(dimension_df: DataFrame) -> DataFrame:
    return dimension_df.withColumn(
        "bookkeeping_before", F.struct(*_SCD_METADATA_COLUMNS)
    )


def _refresh_updated_at(df: DataFrame, run_time: datetime) -> DataFrame:
    """Set ``updated_at`` where the end time, current flag or version number changed since ``_snapshot_scd_metadata``."""
    is_unchanged = F.col("bookkeeping_before").eqNullSafe(
        F.struct(*_SCD_METADATA_COLUMNS)
    )
    updated_at = F.when(is_unchanged, F.col("updated_at")).otherwise(
        timestamp_ntz_lit(run_time)
    )
    return df.withColumn("updated_at", updated_at).drop("bookkeeping_before")


def repair_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair and return an export's dimension."""
    warehouse = create_scratch_warehouse(spark, data_dir, TRACK_DIM)
    repair(warehouse, DRY_RUN_TIME)
    return warehouse.read(TRACK_DIM).select("track_sk", *HISTORY_COLUMNS)


def restate_history_with_late_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate an export's dimension from its fetched records and return the versions with any prior surrogate keys."""
    warehouse = create_scratch_warehouse(spark, data_dir, TRACK_DIM)
    with warehouse.change() as change:
        last_old_key = change.last_key(TRACK_DIM)
    restate(warehouse, read_table(spark, data_dir, TRACK_RECORDS), DRY_RUN_TIME)
    old_key = F.when(F.col("track_sk") <= last_old_key, F.col("track_sk")).alias(
        "old_track_sk"
    )
    return warehouse.read(TRACK_DIM).select(
        "track_id", old_key, "track_name", "popularity", "row_hash", *VALIDITY
    )


def rollback_dimension(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2024, 6, 1)
) -> DataFrame:
    """Roll back an export's dimension to ``cutoff`` and return the remaining versions with a ``reopened`` flag."""
    warehouse = create_scratch_warehouse(spark, data_dir, TRACK_DIM, LOAD_LOG)
    spanning_cutoff_df = warehouse.read(TRACK_DIM).filter(
        (F.col(EFFECTIVE_START) <= timestamp_ntz_lit(cutoff))
        & (F.col(END) > timestamp_ntz_lit(cutoff))
    )
    roll_back(warehouse, cutoff, DRY_RUN_TIME)
    return (
        warehouse.read(TRACK_DIM)
        .join(
            spanning_cutoff_df.selectExpr("track_sk", f"{END} AS undone_end"),
            "track_sk",
            "left",
        )
        .selectExpr(
            "track_sk",
            "track_id",
            "row_hash",
            *VALIDITY,
            "undone_end IS NOT NULL AS reopened",
        )
    )


def retrack_without_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop tracking popularity in an export's dimension and return each version with its collapsed row count."""
    warehouse = create_scratch_warehouse(spark, data_dir, TRACK_DIM)
    stop_tracking(warehouse, ["popularity"], DRY_RUN_TIME)
    versions_df = warehouse.read(TRACK_DIM).select(
        "track_sk", "track_id", "popularity", "row_hash", *VALIDITY
    )
    return versions_df.join(warehouse.read(COLLAPSED_VERSIONS), "track_sk")
