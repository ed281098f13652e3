"""Streaming jobs over fetched track records, which may arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackledger.model import EFFECTIVE_START
from trackledger.operators.history import chain_versions, collapse_unchanged_rows
from trackledger.operators.ordering import KeyedWindow
from trackledger.operators.ranking import newest
from trackledger.operators.records import flatten_records, filter_valid_records
from trackledger.session import run_concurrently
from trackledger.settings import TRACK_BUCKETS
from trackledger.sources.exports import create_scratch_warehouse, stream_table
from trackledger.sources.scratch import cached
from trackledger.sources.warehouse import Change, Warehouse
from trackledger.streaming.sink import (
    repartition_for_write,
    process_available_batches,
    get_affected_partitions,
    upsert,
)
from trackledger.tables import TRACK_RECORDS, VALIDITY_COLUMNS, Table

WINDOW_DAYS = 7

_TRACK_KEY_COLUMNS = ["track_id", "bucket"]

TRACK_STATES = Table(
    "streams",
    "track_states",
    {
        "track_id": "string",
        "track_name": "string",
        "popularity": "int",
        "album_id": "string",
        "row_hash": "string",
        "first_seen": "timestamp_ntz",
        "last_seen": "timestamp_ntz",
        "record_count": "bigint",
        "record_no": "bigint",
        "bucket": "int",
    },
    partition_by="bucket",
)
TRACK_HISTORY = Table(
    "streams",
    "track_history",
    {
        "track_id": "string",
        "popularity": "int",
        "row_hash": "string",
        **VALIDITY_COLUMNS,
        "last_confirmed_at": "timestamp_ntz",
        "run_count": "bigint",
        "bucket": "int",
    },
    partition_by="bucket",
)
TRACK_OBSERVATIONS = Table(
    "streams",
    "track_sightings",
    {
        "track_id": "string",
        "run_at": "timestamp_ntz",
        "record_no": "bigint",
        "row_hash": "string",
        "popularity": "int",
        "bucket": "int",
    },
    partition_by="bucket",
)
FIRST_OCCURRENCES = Table(
    "streams",
    "first_occurrences",
    {
        "run_at": "timestamp_ntz",
        "track_id": "string",
        "row_hash": "string",
        "popularity": "int",
        "duration_ms": "int",
        "run_month": "date",
    },
    partition_by="run_month",
)
FEED_HEALTH = Table(
    "streams",
    "feed_health",
    {
        "window_start": "timestamp_ntz",
        "window_end": "timestamp_ntz",
        "album_type": "string",
        "record_count": "bigint",
        "invalid_count": "bigint",
        "no_preview_count": "bigint",
        "mean_popularity": "double",
    },
)


def keep_track_states(warehouse: Warehouse, records_df: DataFrame) -> None:
    """Maintain one row per track with its latest state. Late records are counted but never overwrite newer values."""

    def upsert_states(change: Change, batch_df: DataFrame) -> None:
        with cached(_merge_track_states(_with_bucket(change, batch_df))) as incoming_df:
            upsert(
                change,
                TRACK_STATES,
                incoming_df.select(*_TRACK_KEY_COLUMNS),
                lambda existing_df: _merge_track_states(
                    incoming_df.unionByName(existing_df)
                ),
            )

    record_states_df = filter_valid_records(flatten_records(records_df)).selectExpr(
        *("track_id", "track_name", "popularity", "album_id", "row_hash", "record_no"),
        *("run_at AS first_seen", "run_at AS last_seen", "1L AS record_count"),
    )
    process_available_batches(
        record_states_df, warehouse, "keep_track_states", upsert_states
    )


def _with_bucket(change: Change, df: DataFrame) -> DataFrame:
    """Add the ``bucket`` column by hashing ``track_id``, so a track always maps to the same partition."""
    num_buckets = change.notes.setdefault(
        "track_buckets", TRACK_BUCKETS.of(change.spark)
    )
    return df.withColumn(
        "bucket", F.pmod(F.xxhash64("track_id"), F.lit(num_buckets)).cast("int")
    )


def _merge_track_states(states_df: DataFrame) -> DataFrame:
    """Aggregate to one state per track. The merge is associative, so batch boundaries do not affect the result."""
    merged_df = states_df.groupBy(*_TRACK_KEY_COLUMNS).agg(
        F.expr(
            "max(struct(last_seen, record_no, track_name, popularity, album_id, row_hash)) AS newest"
        ),
        F.min("first_seen").alias("first_seen"),
        F.sum("record_count").alias("record_count"),
    )
    return merged_df.selectExpr("* EXCEPT (newest)", "newest.*")


def keep_history(warehouse: Warehouse, records_df: DataFrame) -> None:
    """Maintain the SCD2 history from records that may arrive out of order.

    A late record can split a past version or undo the change that separated two versions. Observations are therefore
    stored and used to rebuild the history of each track in a micro-batch. Other tracks are unaffected.
    """
    dedup_args = (["track_id", "run_at"], ["record_no"])

    def rebuild_history(change: Change, batch_df: DataFrame) -> None:
        with cached(_with_bucket(change, newest(batch_df, *dedup_args))) as incoming_df:
            keys_df = incoming_df.select(*_TRACK_KEY_COLUMNS)
            existing_df = change.read(
                TRACK_OBSERVATIONS, get_affected_partitions(TRACK_OBSERVATIONS, keys_df)
            ).join(keys_df, _TRACK_KEY_COLUMNS, "left_semi")
            versions_df = _build_confirmed_versions(
                newest(incoming_df.unionByName(existing_df), *dedup_args)
            )
            run_concurrently(
                change.spark,
                lambda: change.append(
                    TRACK_OBSERVATIONS,
                    repartition_for_write(TRACK_OBSERVATIONS, incoming_df),
                ),
                lambda: upsert(change, TRACK_HISTORY, keys_df, lambda _: versions_df),
            )

    observations_df = filter_valid_records(flatten_records(records_df)).select(
        "track_id", "run_at", "record_no", "row_hash", "popularity"
    )
    process_available_batches(
        observations_df, warehouse, "keep_history", rebuild_history
    )


def _build_confirmed_versions(observations_df: DataFrame) -> DataFrame:
    """Build SCD2 versions. Expects one observation per track and run, which bounds the window partition size."""
    track_window = KeyedWindow(["track_id"], [EFFECTIVE_START])
    collapsed_df = collapse_unchanged_rows(
        observations_df.withColumnRenamed("run_at", EFFECTIVE_START),
        track_window,
        ["row_hash"],
        last=[EFFECTIVE_START],
    )
    confirmation_columns = {
        "last_confirmed_at": F.col(f"last.{EFFECTIVE_START}"),
        "run_count": F.col("stretch_rows"),
    }
    return (
        chain_versions(collapsed_df, track_window)
        .withColumns(confirmation_columns)
        .select(*TRACK_HISTORY.columns)
    )


def pass_first_occurrences(warehouse: Warehouse, records_df: DataFrame) -> None:
    """Append each track state once per run, dropping duplicates no matter how late they arrive.

    Duplicates within a micro-batch are dropped before the shuffle. The remaining rows are anti-joined against the
    output table, reading only the ``run_month`` partitions present in the batch.
    """
    dedup_keys = ["run_at", "track_id", "row_hash"]

    def append_new_records(change: Change, batch_df: DataFrame) -> None:
        with cached(batch_df.dropDuplicates(dedup_keys)) as deduped_df:
            existing_df = change.read(
                FIRST_OCCURRENCES,
                get_affected_partitions(FIRST_OCCURRENCES, deduped_df),
            )
            change.append(
                FIRST_OCCURRENCES, deduped_df.join(existing_df, dedup_keys, "left_anti")
            )

    valid_df = filter_valid_records(flatten_records(records_df)).withColumn(
        "run_month", F.trunc("run_at", "month")
    )
    process_available_batches(
        valid_df.select(*FIRST_OCCURRENCES.columns),
        warehouse,
        "pass_first_occurrences",
        append_new_records,
    )


def keep_feed_health(warehouse: Warehouse, records_df: DataFrame) -> None:
    """Maintain feed volume and quality metrics per album type over a seven-day window with a one-day slide.

    The streaming state holds one row of totals per day and album type. Only these pre-aggregated rows are expanded
    into windows, so each record is aggregated once rather than once per window.
    """
    daily_totals_df = (
        flatten_records(records_df)
        .groupBy(F.to_date("run_at").alias("day"), "album_type")
        .agg(
            F.expr("count(*) AS record_count"),
            F.expr("count(fault) AS invalid_count"),
            F.expr("count_if(coalesce(preview_url, '') = '') AS no_preview_count"),
            F.expr("sum(popularity) AS points"),
            F.expr("count(popularity) AS rated"),
        )
    )

    def overwrite_window_metrics(change: Change, totals_df: DataFrame) -> None:
        window = F.window(
            F.col("day").cast("timestamp_ntz"), f"{WINDOW_DAYS} days", "1 day"
        )
        metrics_df = totals_df.groupBy(window, "album_type").agg(
            *(
                F.sum(name).alias(name)
                for name in ("record_count", "invalid_count", "no_preview_count")
            ),
            F.expr("try_divide(sum(points), sum(rated)) AS mean_popularity"),
        )
        window_bounds = ("window.start AS window_start", "window.end AS window_end")
        change.replace(
            FEED_HEALTH, metrics_df.selectExpr(*window_bounds, "* EXCEPT (window)")
        )

    process_available_batches(
        daily_totals_df,
        warehouse,
        "keep_feed_health",
        overwrite_window_metrics,
        output_mode="complete",
    )


def stream_latest_track_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream an export's fetched records and return the latest state of each track."""
    warehouse = create_scratch_warehouse(spark)
    keep_track_states(warehouse, stream_table(spark, data_dir, TRACK_RECORDS))
    return warehouse.read(TRACK_STATES).drop("record_no", "bucket")


def stream_history_with_late_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream an export's fetched records and return the history, with the number of runs that observed each version."""
    warehouse = create_scratch_warehouse(spark)
    keep_history(warehouse, stream_table(spark, data_dir, TRACK_RECORDS))
    return warehouse.read(TRACK_HISTORY).drop("bucket")


def stream_deduplicate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream an export's fetched records and return the distinct track states per run."""
    warehouse = create_scratch_warehouse(spark)
    pass_first_occurrences(warehouse, stream_table(spark, data_dir, TRACK_RECORDS))
    return warehouse.read(FIRST_OCCURRENCES).drop("run_month")


def stream_feed_health_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream an export's fetched records and return feed health metrics for each seven-day sliding window."""
    warehouse = create_scratch_warehouse(spark)
    keep_feed_health(warehouse, stream_table(spark, data_dir, TRACK_RECORDS))
    return warehouse.read(FEED_HEALTH)
