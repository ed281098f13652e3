"""Backfill full SCD Type 2 histories from past observations of tracks, albums, artists or any other feed."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackledger.functions.hashing import row_hash
from trackledger.functions.json_values import typed, with_json_variant
from trackledger.model import (
    ATTRIBUTE_NAMES,
    CURRENT_FLAG,
    HISTORY_COLUMNS,
    EFFECTIVE_START,
    TRACKED_COLUMNS,
    VALIDITY,
)
from trackledger.operators.history import build_history, build_run_history
from trackledger.operators.merge import with_audit_timestamps
from trackledger.operators.numbering import assign_sequential_ids
from trackledger.operators.ordering import KeyedWindow
from trackledger.operators.records import (
    flatten_records,
    record_to_json,
    get_rejected_records,
    filter_valid_records,
)
from trackledger.operators.responses import album_popularity, parse_valid_responses
from trackledger.operators.spreading import repartition_if_few_files
from trackledger.plans.maintenance import VERSION_ARCHIVE
from trackledger.plans.tracking import tracked_attributes
from trackledger.session import run_concurrently
from trackledger.sources.exports import (
    DRY_RUN_TIME,
    read_table,
    create_scratch_warehouse,
)
from trackledger.sources.landing import run_file_path
from trackledger.sources.scratch import Scratch
from trackledger.sources.warehouse import Change, Warehouse
from trackledger.tables import (
    ALBUM_DETAILS,
    QUARANTINE,
    RECORD_FIELDS,
    TRACK_DIM,
    TRACK_RECORDS,
    VALIDITY_COLUMNS,
    Table,
)

_ALBUM_ATTRIBUTES = {
    "album_name": "string",
    "release_date": "string",
    "album_type": "string",
    "popularity": "int",
}

ALBUM_DIM = Table(
    "dimensions",
    "album_dim",
    {"album_id": "string", **_ALBUM_ATTRIBUTES, **VALIDITY_COLUMNS},
    required=("album_id", EFFECTIVE_START, CURRENT_FLAG),
)
ARTIST_DIM = Table(
    "dimensions",
    "artist_dim",
    {"artist_id": "string", "artist_name": "string", **VALIDITY_COLUMNS},
    required=("artist_id", EFFECTIVE_START, CURRENT_FLAG),
)
EVENTS = Table(
    "feed",
    "events",
    {
        "event_id": "bigint",
        "ts": "timestamp_ntz",
        "user_id": "bigint",
        "event_type": "string",
        "props": "string",
    },
)


def track_history(
    records: DataFrame, tracked: Sequence[str], hashed: Sequence[str] = TRACKED_COLUMNS
) -> DataFrame:
    """Build track versions from the valid feed records, keeping the last record per track and run.

    ``tracked`` lists the columns used for change detection, and ``hashed`` those used to compute ``row_hash``.
    """
    valid_df = filter_valid_records(flatten_records(records, hashed))
    track_ids_df = records.selectExpr("id AS track_id")
    return build_history(
        valid_df, ["track_id"], "run_at", tracked, ["record_no"], source=track_ids_df
    )


def build_artist_history(records: DataFrame) -> DataFrame:
    """Build each artist's name history from track credits, keeping the last credit per artist and run."""
    credits_df = (
        records.selectExpr(
            "record_no", "run_at", "posexplode(artists) AS (credit_pos, artist)"
        )
        .selectExpr(
            "record_no",
            "run_at",
            "credit_pos",
            "artist.id AS artist_id",
            "artist.name AS artist_name",
        )
        .filter("artist_id IS NOT NULL AND artist_name IS NOT NULL")
    )
    history_df = build_run_history(
        credits_df, ["artist_id"], ["artist_name"], ["record_no", "credit_pos"]
    )
    return history_df.select(*ARTIST_DIM.columns)


def quarantine_records(transaction: Change, records: DataFrame) -> int:
    """Quarantine invalid typed records in their raw staging format, skipping those already quarantined."""
    flattened_df = flatten_records(
        records.withColumn("record", F.struct(*RECORD_FIELDS))
    )
    invalid_df = flattened_df.filter("fault IS NOT NULL").select(
        "run_at", "fault", "record.*"
    )
    staging_columns = {
        "file_path": run_file_path(),
        "loaded_at": F.col("run_at"),
        "raw_track_data": record_to_json(),
    }
    rejected_df = get_rejected_records(invalid_df.withColumns(staging_columns))
    existing_df = transaction.read(QUARANTINE)
    return transaction.append(
        QUARANTINE, rejected_df.join(existing_df, list(staging_columns), "left_anti")
    )


def backfill(warehouse: Warehouse, records: DataFrame, run_time: datetime) -> int:
    """Overwrite the full track history as if ``records`` had been merged run by run, and return the row count."""
    with warehouse.change() as transaction, Scratch(warehouse.spark) as scratch:
        history_df = track_history(
            records, tracked=["row_hash"], hashed=tracked_attributes(transaction)
        )
        versions_df, _ = run_concurrently(
            transaction.spark,
            lambda: scratch.keep(history_df.select(*HISTORY_COLUMNS)),
            lambda: quarantine_records(transaction, records),
        )
        keyed_df = with_audit_timestamps(
            assign_sequential_ids(
                versions_df, "track_sk", transaction.last_key(TRACK_DIM)
            ),
            run_time,
        )
        transaction.clear(TRACK_DIM)
        transaction.clear(VERSION_ARCHIVE)
        return transaction.append(
            TRACK_DIM,
            transaction.read(TRACK_DIM).unionByName(keyed_df, allowMissingColumns=True),
        )


def backfill_track_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return a track dimension from an export's feed records."""
    warehouse = create_scratch_warehouse(spark)
    backfill(warehouse, read_table(spark, data_dir, TRACK_RECORDS), DRY_RUN_TIME)
    return warehouse.read(TRACK_DIM).select("track_sk", *HISTORY_COLUMNS)


def backfill_tracking_all_attributes(
    spark: SparkSession, data_dir: str, tracked: Sequence[str] = ATTRIBUTE_NAMES[1:]
) -> DataFrame:
    """Build the history by comparing ``tracked`` columns by value, flagging versions the default row hash misses."""
    history_df = track_history(read_table(spark, data_dir, TRACK_RECORDS), tracked)
    hashed_df = KeyedWindow(["track_id"], [EFFECTIVE_START]).scan(
        history_df.withColumn("row_hash", row_hash()), previous=["row_hash"]
    )
    return hashed_df.selectExpr(
        *ATTRIBUTE_NAMES, *VALIDITY, "previous.row_hash <=> row_hash AS missed_by_hash"
    )


def album_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an album dimension from the valid album detail responses and return the written table."""
    observations_df = parse_valid_responses(
        read_table(spark, data_dir, ALBUM_DETAILS)
    ).withColumns(
        {
            "album_name": typed("document:name", "string"),
            "release_date": typed("document:release_date", "string"),
            "album_type": typed("document:album_type", "string"),
            "popularity": album_popularity("document"),
        }
    )
    history_df = build_run_history(
        observations_df, ["album_id"], list(_ALBUM_ATTRIBUTES), ["response_id"]
    )
    return create_scratch_warehouse(spark).store(
        ALBUM_DIM, history_df.select(*ALBUM_DIM.columns)
    )


def artist_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an artist dimension from all credits to capture name changes that the track hash ignores."""
    return create_scratch_warehouse(spark).store(
        ARTIST_DIM, build_artist_history(read_table(spark, data_dir, TRACK_RECORDS))
    )


def event_state_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the history of each user's event type and JSON property ``k``, using event time rather than run time."""
    events_df = read_table(spark, data_dir, EVENTS).filter(
        "user_id IS NOT NULL AND ts IS NOT NULL"
    )
    parsed_df = with_json_variant(repartition_if_few_files(events_df), "props")
    observations_df = parsed_df.withColumn("k", typed("document:k", "int")).drop(
        "document", "props"
    )
    tracked_columns = ["event_type", "k"]
    history_df = build_history(
        observations_df,
        ["user_id"],
        "ts",
        tracked_columns,
        ["event_id", *tracked_columns],
        version_type="int",
        source=events_df,
    )
    return history_df.select("user_id", *tracked_columns, *VALIDITY)
