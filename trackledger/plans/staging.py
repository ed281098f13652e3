"""Validation, profiling and transformation of staged records, without merging them into the dimension."""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackledger.model import ATTRIBUTE_NAMES, ATTRIBUTES, EFFECTIVE_START
from trackledger.operators.merge import classify_changes
from trackledger.operators.payload_shapes import profile_json_paths
from trackledger.operators.records import flatten_payloads, filter_valid_records
from trackledger.operators.selection import (
    LATEST_PER_TRACK,
    deduplicate_valid_records,
    split_by_validity,
)
from trackledger.operators.temporal import get_current_rows
from trackledger.plans.tracking import read_tracked_attributes
from trackledger.session import run_concurrently
from trackledger.sources.exports import read_table, create_scratch_warehouse
from trackledger.sources.scratch import Scratch
from trackledger.sources.warehouse import Warehouse
from trackledger.tables import (
    ATTRIBUTE_COLUMNS,
    ATTRIBUTE_LIMITS,
    LINEAGE_COLUMNS,
    QUARANTINE,
    TRACK_DIM,
    TRACKS_STAGING,
    Table,
)

# These two tables reflect the current staging data. The permanent quarantine is written when a merge consumes the rows.
STAGED_ACCEPTED = Table(
    "staging",
    "accepted_records",
    {**LINEAGE_COLUMNS, **ATTRIBUTE_COLUMNS, "row_hash": "string"},
    required=("track_id", "row_hash"),
    limits=ATTRIBUTE_LIMITS,
)
STAGED_QUARANTINE = dataclasses.replace(QUARANTINE, namespace="staging")

LATEST_TRACKS = Table(
    "dimensions",
    "latest_tracks",
    {**ATTRIBUTE_COLUMNS, "as_of": "timestamp_ntz", "action": "string"},
    required=("track_id", "as_of"),
)


def split_staging(warehouse: Warehouse) -> None:
    """Write valid staged rows to the typed accepted table, and quarantine invalid rows with a rejection reason."""
    with warehouse.change() as change, Scratch(warehouse.spark) as scratch:
        records = split_by_validity(
            flatten_payloads(change.read(TRACKS_STAGING)), scratch
        )
        run_concurrently(
            change.spark,
            lambda: change.replace(STAGED_ACCEPTED, records.fit),
            lambda: change.replace(STAGED_QUARANTINE, records.unfit),
        )


def upsert_latest(warehouse: Warehouse) -> None:
    """Upsert staged records into the one-row-per-track table, which is seeded from the dimension's current rows.

    A newer record overwrites all attributes. ``action`` records whether this upsert inserted, updated or kept the row.
    """
    with warehouse.change() as change, Scratch(warehouse.spark) as scratch:
        if change.exists(LATEST_TRACKS):
            existing_df = change.read(LATEST_TRACKS)
        else:
            existing_df = get_current_rows(change.read(TRACK_DIM)).withColumnRenamed(
                EFFECTIVE_START, "as_of"
            )
        records = split_by_validity(
            flatten_payloads(change.read(TRACKS_STAGING)), scratch, LATEST_PER_TRACK
        )
        staged_df = records.fit.withColumnRenamed("loaded_at", "as_of")
        state_struct = F.struct(*ATTRIBUTE_NAMES, "as_of")
        action_sql = "CASE WHEN held IS NULL THEN 'inserted' WHEN staged.as_of > held.as_of THEN 'updated' ELSE 'kept' END"
        upserted_df = (
            existing_df.select("track_id", state_struct.alias("held"))
            .join(
                staged_df.select("track_id", state_struct.alias("staged")),
                "track_id",
                "full",
            )
            .selectExpr(
                f"{action_sql} AS action", "IF(action = 'kept', held, staged) AS state"
            )
        )
        run_concurrently(
            change.spark,
            lambda: change.replace(
                LATEST_TRACKS, upserted_df.select("state.*", "action")
            ),
            lambda: change.replace(STAGED_QUARANTINE, records.unfit),
        )


def quarantine_invalid_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate an export's staged records and return the invalid ones with the reason and failing attribute."""
    warehouse = create_scratch_warehouse(spark, data_dir, TRACKS_STAGING)
    split_staging(warehouse)
    return warehouse.read(STAGED_QUARANTINE)


def upsert_latest_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert an export's staged records into its current rows and return the resulting SCD Type 1 table."""
    warehouse = create_scratch_warehouse(spark, data_dir, TRACKS_STAGING, TRACK_DIM)
    upsert_latest(warehouse)
    return warehouse.read(LATEST_TRACKS)


def flatten_staged_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten every staged row into typed attributes, with its row hash and a validity flag."""
    records_df = flatten_payloads(read_table(spark, data_dir, TRACKS_STAGING))
    return records_df.selectExpr(
        *LINEAGE_COLUMNS, *ATTRIBUTE_NAMES, "row_hash", "fault IS NULL AS is_valid"
    )


def latest_staged_per_track(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the record a merge would select for each track. ``tied_hashes`` > 1 means the tie-breaker was needed."""
    loads_df = (
        filter_valid_records(
            flatten_payloads(read_table(spark, data_dir, TRACKS_STAGING))
        )
        .groupBy("track_id", "loaded_at")
        .agg(
            F.expr(
                "max(struct(file_path, raw_track_data, track_name, popularity, row_hash)) AS chosen"
            ),
            F.expr("count(*) AS row_count"),
            F.expr("count(DISTINCT row_hash) AS tied_hashes"),
        )
    )
    output_columns = ["file_path", "loaded_at", "track_name", "popularity", "row_hash"]
    return (
        loads_df.select("*", "chosen.*")
        .groupBy("track_id")
        .agg(
            F.max_by(F.struct(*output_columns), "loaded_at").alias("newest"),
            F.sum("row_count").alias("staged_rows"),
            F.max_by("tied_hashes", "loaded_at").alias("tied_hashes"),
        )
        .select("track_id", "newest.*", "staged_rows", "tied_hashes")
    )


def classify_staged_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the merge: return each staged track's change type and the version number it would add."""
    staged_df = flatten_payloads(
        read_table(spark, data_dir, TRACKS_STAGING),
        tracked=read_tracked_attributes(spark, data_dir),
    )
    observations_df = deduplicate_valid_records(staged_df).withColumnRenamed(
        "loaded_at", EFFECTIVE_START
    )
    return classify_changes(
        observations_df, read_table(spark, data_dir, TRACK_DIM)
    ).selectExpr(
        "track_id",
        "change_type",
        f"{EFFECTIVE_START} AS loaded_at",
        "row_hash AS staged_hash",
        "current.track_sk AS current_track_sk",
        "current.row_hash AS current_hash",
        "IF(change_type IN ('unchanged', 'stale'), NULL, coalesce(last_version, 0) + 1) AS next_version",
    )


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each JSON path and type in the staged objects, with its record count and first and last load times."""
    profile_df = profile_json_paths(
        read_table(spark, data_dir, TRACKS_STAGING), "raw_track_data", "loaded_at"
    )
    return profile_df.withColumnsRenamed(
        {"first_seen": "first_loaded_at", "last_seen": "last_loaded_at"}
    )


def staged_attribute_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, cast failures, exact distinct counts and lengths for each non-array staged attribute.

    A single pass counts rows per attribute and value, and all metrics are derived from those counts.
    """
    scalar_attributes = [
        attribute for attribute in ATTRIBUTES if not attribute.type.startswith("array")
    ]
    stack_args = ", ".join(
        f"'{a.name}', CAST({a.name} AS STRING), bad_casts.{a.name}"
        for a in scalar_attributes
    )
    value_counts_df = (
        flatten_payloads(read_table(spark, data_dir, TRACKS_STAGING))
        .selectExpr(
            f"stack({len(scalar_attributes)}, {stack_args}) AS (attribute, value, is_bad_cast)"
        )
        .groupBy("attribute", "value")
        .agg(
            F.expr("count(*) AS occurrences"),
            F.expr("count_if(is_bad_cast) AS bad_casts"),
        )
    )
    # Add a zero-count row per attribute so that every attribute is reported even when staging is empty.
    attribute_names = F.explode(
        F.lit([attribute.name for attribute in scalar_attributes])
    )
    zero_counts_df = spark.range(1).select(
        attribute_names, F.lit(None), F.lit(0), F.lit(0)
    )
    limit_sql = f"CASE attribute {' '.join(f'WHEN {a.name!r} THEN {a.limit}' for a in scalar_attributes if a.limit)} END"
    return (
        value_counts_df.union(zero_counts_df)
        .groupBy("attribute")
        .agg(
            F.expr("sum(occurrences) AS row_count"),
            F.expr("sum(occurrences) FILTER (WHERE value IS NULL) AS null_count"),
            F.expr("sum(bad_casts) AS bad_cast_count"),
            F.expr("count(value) AS distinct_count"),
            F.expr(
                f"max(length(value)) FILTER (WHERE {limit_sql} IS NOT NULL) AS max_length"
            ),
            F.expr(
                f"sum(occurrences * CAST(coalesce(length(value), 0) > {limit_sql} AS INT)) AS too_long_count"
            ),
        )
    )
