"""Dimension maintenance that neither adds nor deletes versions: corrections, schema evolution, archiving, rekeying."""

from __future__ import annotations

import dataclasses
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackledger.functions.times import timestamp_ntz_lit
from trackledger.model import (
    ATTRIBUTE_NAMES,
    END,
    CURRENT_FLAG,
    EFFECTIVE_START,
    UNTRACKED_COLUMNS,
    VALIDITY,
)
from trackledger.operators.numbering import assign_sequential_ids
from trackledger.operators.ranking import newest
from trackledger.operators.selection import deduplicate_valid_records
from trackledger.operators.temporal import get_current_rows
from trackledger.plans.tracking import flatten_for_dimension, tracked_attributes
from trackledger.sources.exports import DRY_RUN_TIME, create_scratch_warehouse
from trackledger.sources.scratch import Scratch, materialize
from trackledger.sources.warehouse import Change, Snapshot, Warehouse
from trackledger.tables import TRACK_DIM, TRACKS_STAGING, Table

VERSION_ARCHIVE = dataclasses.replace(
    TRACK_DIM,
    namespace="archive",
    name="track_versions",
    columns={**TRACK_DIM.columns, "archive_month": "date"},
    limits={},
    partition_by="archive_month",
    surrogate_key=None,
)
KEY_MAP = Table(
    "audit",
    "track_key_map",
    {
        "track_sk": "bigint",
        "new_track_sk": "bigint",
        "track_id": "string",
        EFFECTIVE_START: "timestamp_ntz",
    },
)

_ADDABLE_TYPES = ("string", "int", "boolean", "date")


def correct_untracked(warehouse: Warehouse, run_time: datetime) -> DataFrame:
    """Overwrite untracked attributes of current rows (SCD Type 1) from newer staged records with the same row hash.

    Return the surrogate keys of the updated rows.
    """
    with warehouse.change() as txn:
        untracked_cols = [
            name
            for name in ATTRIBUTE_NAMES
            if name not in ("track_id", *tracked_attributes(txn))
        ]
        untracked_struct = F.struct(*untracked_cols)
        staged_df = deduplicate_valid_records(
            flatten_for_dimension(txn, txn.read(TRACKS_STAGING))
        )
        corrections_df = materialize(
            get_current_rows(txn.read(TRACK_DIM))
            .join(
                staged_df.select(
                    "track_id",
                    "row_hash",
                    "loaded_at",
                    untracked_struct.alias("update"),
                ),
                ["track_id", "row_hash"],
            )
            .filter(
                (F.col("loaded_at") > F.col(EFFECTIVE_START))
                & ~untracked_struct.eqNullSafe(F.col("update"))
            )
            .select("track_sk", "update")
        )
        if not corrections_df.isEmpty():
            _update_current_rows(txn, corrections_df, run_time)
        return corrections_df.select("track_sk")


def add_columns(
    warehouse: Warehouse, columns: Mapping[str, str], run_time: datetime
) -> None:
    """Add top-level record fields to the dimension, given as a mapping of column name to type.

    Current rows are backfilled from staging, and later merges populate the versions they insert. Closed rows are
    not rewritten and return null for the new columns.
    """
    invalid_cols = [
        name
        for name, data_type in columns.items()
        if name in TRACK_DIM.columns or data_type not in _ADDABLE_TYPES
    ]
    if invalid_cols:
        raise ValueError(
            f"{invalid_cols} must be new columns of a type among {_ADDABLE_TYPES}"
        )
    with warehouse.change() as txn:
        txn.add_columns(TRACK_DIM, columns)
        staged_df = deduplicate_valid_records(
            flatten_for_dimension(txn, txn.read(TRACKS_STAGING))
        )
        current_df = get_current_rows(txn.read(TRACK_DIM)).select(
            "track_id", "track_sk"
        )
        updates_df = staged_df.join(current_df, "track_id").select(
            "track_sk", F.struct(*columns).alias("update")
        )
        _update_current_rows(txn, updates_df, run_time)


def _update_current_rows(
    txn: Change, updates_df: DataFrame, run_time: datetime
) -> None:
    """Apply the ``update`` struct in ``updates_df`` to the rows flagged as current, matching on ``track_sk``."""
    update_cols = updates_df.schema["update"].dataType.names
    assignments = {
        "updated_at": timestamp_ntz_lit(run_time),
        **{name: F.col(f"update.{name}") for name in update_cols},
    }
    current_df = txn.read(TRACK_DIM, partitions=["true"]).join(
        updates_df, "track_sk", "left"
    )
    updated_df = current_df.withColumns(
        {name: F.nvl2("update", value, name) for name, value in assignments.items()}
    )
    txn.rewrite(TRACK_DIM, updated_df.drop("update"), partitions=["true"])


def archive_versions(warehouse: Warehouse, closed_before: datetime) -> int:
    """Move versions that ended before ``closed_before`` to an archive partitioned by month and return the count.

    Each track's latest row is always retained, so that merges can still find the track and its version number.
    Both tables are committed atomically, so readers never see duplicate or missing rows.
    """
    with warehouse.change() as txn, Scratch(warehouse.spark) as scratch:
        is_expired = (
            ~F.col(CURRENT_FLAG)
            & F.isnotnull(END)
            & (F.col(END) < timestamp_ntz_lit(closed_before))
        )
        latest_df = newest(
            txn.read(TRACK_DIM), ["track_id"], [EFFECTIVE_START, "track_sk"]
        )
        retained_df = scratch.keep(
            latest_df.filter(is_expired).selectExpr("track_sk", "true AS is_spared")
        )
        closed_df = txn.read(TRACK_DIM, partitions=["false"]).join(
            retained_df, "track_sk", "left"
        )
        should_archive = is_expired & F.isnull("is_spared")

        txn.add_columns(VERSION_ARCHIVE, txn.declared(TRACK_DIM).columns)
        to_archive_df = (
            closed_df.filter(should_archive)
            .drop("is_spared")
            .withColumn("archive_month", F.trunc(END, "month"))
        )
        archived_count = txn.append(
            VERSION_ARCHIVE, to_archive_df.hint("rebalance", "archive_month")
        )
        if archived_count:
            txn.rewrite(
                TRACK_DIM,
                closed_df.filter(~should_archive).drop("is_spared"),
                partitions=["false"],
            )
        return archived_count


def unarchive_versions(warehouse: Warehouse) -> None:
    """Move all archived versions back into the dimension."""
    with warehouse.change() as txn:
        if txn.has_files(VERSION_ARCHIVE):
            txn.add_columns(VERSION_ARCHIVE, txn.declared(TRACK_DIM).columns)
            txn.rewrite(
                TRACK_DIM,
                txn.read(VERSION_ARCHIVE).drop("archive_month"),
                partitions=[],
            )
            txn.clear(VERSION_ARCHIVE)


def require_full_history(
    snapshot: Snapshot, since: datetime = datetime.min
) -> DataFrame:
    """Return the dimension for jobs that need full history, raising if an archived version ended after ``since``."""
    if (
        not snapshot.read(VERSION_ARCHIVE)
        .filter(F.col(END) > timestamp_ntz_lit(since))
        .isEmpty()
    ):
        raise ValueError(
            "this job needs versions that are archived; unarchive them first"
        )
    return snapshot.read(TRACK_DIM)


def renumber(warehouse: Warehouse) -> None:
    """Reassign the dimension's surrogate keys as 1 to n in load order and store the old-to-new key mapping.

    Only the three sort key columns go through the sort.
    """
    with warehouse.change() as txn, Scratch(warehouse.spark) as scratch:
        dim_df = require_full_history(txn)
        sort_cols = [EFFECTIVE_START, "track_id", "track_sk"]
        sorted_df = scratch.keep(dim_df.select(*sort_cols).orderBy(*sort_cols))
        txn.replace(
            KEY_MAP,
            assign_sequential_ids(sorted_df, "new_track_sk", sorted_by=sort_cols),
        )
        rekeyed_df = dim_df.join(
            txn.read(KEY_MAP).select("track_sk", "new_track_sk"), "track_sk"
        )
        txn.rewrite(
            TRACK_DIM,
            rekeyed_df.drop("track_sk").withColumnRenamed("new_track_sk", "track_sk"),
        )
        txn.release_keys(TRACK_DIM)


def compact(warehouse: Warehouse, folders: int = 100) -> None:
    """Compact each table or partition that appends have fragmented across more than ``folders`` folders."""
    with warehouse.change() as txn:
        for table in txn.tables():
            fragmented_partitions = [
                partition
                for partition, count in txn.folder_counts(table).items()
                if count > folders
            ]
            if fragmented_partitions:
                df = txn.read(table, fragmented_partitions).hint(
                    "rebalance", *filter(None, [table.partition_by])
                )
                txn.rewrite(table, df, fragmented_partitions)


def overwrite_untracked_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct an export's dimension from its staged records and return the corrected rows."""
    warehouse = create_scratch_warehouse(spark, data_dir, TRACKS_STAGING, TRACK_DIM)
    corrected_keys_df = correct_untracked(warehouse, DRY_RUN_TIME)
    current_df = warehouse.read(TRACK_DIM).filter(CURRENT_FLAG)
    return current_df.join(corrected_keys_df, "track_sk", "left_semi").select(
        "track_sk", "track_id", *UNTRACKED_COLUMNS
    )


def add_dimension_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add disc and track numbers to an export's dimension and return all rows with the new columns."""
    columns = {"disc_number": "int", "track_number": "int"}
    warehouse = create_scratch_warehouse(spark, data_dir, TRACKS_STAGING, TRACK_DIM)
    add_columns(warehouse, columns, DRY_RUN_TIME)
    return warehouse.read(TRACK_DIM).select(
        "track_sk", "track_id", "row_hash", CURRENT_FLAG, *columns
    )


def archive_closed_versions(
    spark: SparkSession, data_dir: str, closed_before: datetime = datetime(2024, 4, 1)
) -> DataFrame:
    """Archive old versions of an export's dimension and return all live and archived rows, labeled by ``stored_in``."""
    warehouse = create_scratch_warehouse(spark, data_dir, TRACK_DIM)
    archive_versions(warehouse, closed_before)
    live_df = warehouse.read(TRACK_DIM).withColumn("stored_in", F.lit("live"))
    archived_df = warehouse.read(VERSION_ARCHIVE).withColumn(
        "stored_in", F.lit("archive")
    )
    combined_df = live_df.unionByName(archived_df, allowMissingColumns=True)
    return combined_df.select(
        "track_sk", "track_id", "row_hash", *VALIDITY, "stored_in", "archive_month"
    )


def renumber_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Renumber the surrogate keys of an export's dimension and return the old-to-new key mapping."""
    warehouse = create_scratch_warehouse(spark, data_dir, TRACK_DIM)
    renumber(warehouse)
    return warehouse.read(KEY_MAP)
