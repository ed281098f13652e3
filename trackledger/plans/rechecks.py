"""Weekly rechecks of known albums: assemble paginated track lists and detect removed or relisted tracks.

A *check* is one run's responses for one album. Only a complete check can show that a track was removed.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackledger.functions.json_values import typed
from trackledger.model import (
    END,
    CURRENT_FLAG,
    HISTORY_COLUMNS,
    EFFECTIVE_START,
    VERSION_NUMBER,
)
from trackledger.operators.history import version_number
from trackledger.operators.merge import close_versions, with_audit_timestamps
from trackledger.operators.numbering import assign_sequential_ids
from trackledger.operators.ordering import KeyedWindow, with_lag_and_lead
from trackledger.operators.ranking import newest
from trackledger.operators.records import flatten_payloads, with_track_id
from trackledger.operators.responses import (
    REQUEST_KEY,
    extract_items_as_json,
    parse_valid_responses_verbatim,
)
from trackledger.session import run_concurrently
from trackledger.sources.exports import (
    DRY_RUN_TIME,
    read_table,
    create_scratch_warehouse,
)
from trackledger.sources.scratch import Scratch
from trackledger.sources.warehouse import Change, Warehouse
from trackledger.tables import ALBUM_RECHECK_PAGES, TRACK_DIM, Table

_CHECK_COLUMNS = {"run_at": "timestamp_ntz", "album_id": "string"}

TRACK_LISTS = Table(
    "extracts",
    "track_lists",
    {
        **_CHECK_COLUMNS,
        "item_pos": "int",
        "items_total": "int",
        "page_count": "int",
        "raw_track_data": "string",
    },
)
INCOMPLETE_CHECKS = Table(
    "rejects",
    "incomplete_checks",
    {**_CHECK_COLUMNS, "page_count": "int", "items_received": "int"},
)


def assemble_track_lists(warehouse: Warehouse, pages: DataFrame) -> int:
    """Write the full track list of each complete check in ``pages``, and record incomplete checks for refetching."""
    with warehouse.change() as change, Scratch(warehouse.spark) as scratch:
        checks_df, items_df = _assemble_checks(pages, scratch)
        return run_concurrently(
            change.spark,
            lambda: change.replace(TRACK_LISTS, items_df),
            lambda: _write_incomplete_checks(change, checks_df),
        )[0]


def follow_track_lists(
    warehouse: Warehouse, pages: DataFrame, run_time: datetime
) -> None:
    """Close the versions of tracks removed from their album, and insert a new version for each relisted track.

    A complete check applies to tracks whose latest row belongs to its album and whose entire history predates it.
    A relisted track inherits the attributes of that latest row. Unknown tracks are left to the daily job.
    """
    with warehouse.change() as change, Scratch(warehouse.spark) as scratch:
        checks_df, items_df = _assemble_checks(pages, scratch)
        dimension_df = change.read(TRACK_DIM)
        transitions_df, last_key, _ = run_concurrently(
            change.spark,
            lambda: scratch.keep(
                _find_presence_changes(
                    dimension_df, checks_df.filter("is_complete"), items_df, scratch
                )
            ),
            lambda: change.last_key(TRACK_DIM),
            lambda: _write_incomplete_checks(change, checks_df),
        )
        if transitions_df.isEmpty():
            return
        relistings_df = transitions_df.filter("is_listed").select(
            "track_sk",
            EFFECTIVE_START,
            END,
            VERSION_NUMBER,
            F.isnull(END).alias(CURRENT_FLAG),
        )
        new_versions_df = scratch.keep(
            dimension_df.drop(EFFECTIVE_START, END, VERSION_NUMBER, CURRENT_FLAG)
            .join(relistings_df, "track_sk")
            .drop("track_sk")
        )
        removals_df = transitions_df.filter("is_first AND NOT is_listed").select(
            "track_id", EFFECTIVE_START
        )
        current_df = change.take_out(
            TRACK_DIM, removals_df.select("track_id"), partitions=["true"]
        )
        inserts_df = with_audit_timestamps(
            assign_sequential_ids(new_versions_df, "track_sk", last_key), run_time
        )
        change.rewrite(
            TRACK_DIM,
            close_versions(current_df, removals_df, run_time).unionByName(inserts_df),
            partitions=[],
        )


def _assemble_checks(
    responses_df: DataFrame, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Return all checks with an ``is_complete`` flag, and the items of complete checks as ``TRACK_LISTS`` rows.

    A check is complete if its pages are contiguous from offset 0 and each reports a total equal to the items received.
    """
    parsed_df = parse_valid_responses_verbatim(responses_df).withColumns(
        {"items": extract_items_as_json(), "total": typed("document:total", "int")}
    )
    latest_df = newest(parsed_df, [*REQUEST_KEY, "page_offset"], ["response_id"])
    pages_df = scratch.keep(
        latest_df.selectExpr(
            *REQUEST_KEY, "page_offset", "items", "total", "size(items) AS item_count"
        )
    )
    page_bounds_df = pages_df.drop("items").withColumn(
        "page_end", F.expr("bigint(page_offset) + item_count")
    )
    lagged_df = with_lag_and_lead(
        page_bounds_df, KeyedWindow(REQUEST_KEY, ["page_offset"]), previous=["page_end"]
    )
    check_stats_df = lagged_df.groupBy(*REQUEST_KEY).agg(
        F.expr("int(count(*)) AS page_count"),
        F.expr("int(sum(item_count)) AS items_received"),
        F.expr(
            """every(page_offset = coalesce(previous.page_end, 0) AND total IS NOT NULL)
               AND min(total) = sum(item_count) AND max(total) = sum(item_count) AS is_complete"""
        ),
    )
    requests_df = (
        responses_df.select(*REQUEST_KEY)
        .distinct()
        .join(check_stats_df, REQUEST_KEY, "left")
    )
    checks_df = scratch.keep(
        requests_df.fillna({"page_count": 0, "items_received": 0, "is_complete": False})
    )
    items_df = (
        pages_df.join(checks_df.filter("is_complete"), REQUEST_KEY)
        .select("*", F.posexplode("items").alias("place", "raw_track_data"))
        .withColumns(
            {
                "item_pos": F.col("page_offset") + F.col("place"),
                "items_total": F.col("total"),
            }
        )
    )
    return checks_df, items_df.filter("raw_track_data IS NOT NULL").select(
        *TRACK_LISTS.columns
    )


def _write_incomplete_checks(change: Change, checks_df: DataFrame) -> None:
    change.replace(
        INCOMPLETE_CHECKS, checks_df.filter("NOT is_complete").drop("is_complete")
    )


def _find_presence_changes(
    dimension_df: DataFrame, checks_df: DataFrame, items_df: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return each removal or relisting, with the track's latest surrogate key and the SCD columns for a new version.

    Each track matches at most one check per run, which bounds the join fan-out and the window partition size.
    """
    tracks_df = dimension_df.groupBy("track_id").agg(
        F.expr(f"max(struct({EFFECTIVE_START}, track_sk, album_id)) AS last"),
        F.expr(f"max(greatest({EFFECTIVE_START}, {END})) AS settled_at"),
        F.expr(f"any({CURRENT_FLAG}) AS was_open"),
        F.expr(f"coalesce(max({VERSION_NUMBER}), 0) AS last_version"),
    )
    # Materialize so the join can split partitions skewed by albums with very many tracks.
    tracks_df = scratch.keep(
        tracks_df.selectExpr("* EXCEPT (last)", "last.track_sk", "last.album_id")
    )
    listed_df = (
        with_track_id(items_df)
        .selectExpr(*REQUEST_KEY, "track_id", "true AS is_listed")
        .distinct()
    )
    track_window = Window.partitionBy("track_id").orderBy("run_at")
    transition_columns = {
        EFFECTIVE_START: F.col("run_at"),
        END: F.lead("run_at").over(track_window),
        "is_first": F.row_number().over(track_window) == 1,
        "returns": F.count_if("is_listed").over(track_window),
    }
    return (
        tracks_df.join(checks_df.select(*REQUEST_KEY), "album_id")
        .filter("settled_at < run_at")
        .join(listed_df, [*REQUEST_KEY, "track_id"], "left")
        .fillna({"is_listed": False})
        .withColumn(
            "was_open", F.coalesce(F.lag("is_listed").over(track_window), "was_open")
        )
        .filter("is_listed != was_open")
        .withColumns(transition_columns)
        .withColumn(VERSION_NUMBER, version_number("last_version + returns"))
    )


def assemble_paged_track_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble the track lists of an export's complete checks and return each item's position and main fields."""
    warehouse = create_scratch_warehouse(spark)
    assemble_track_lists(warehouse, read_table(spark, data_dir, ALBUM_RECHECK_PAGES))
    return flatten_payloads(
        warehouse.read(TRACK_LISTS).withColumnRenamed("album_id", "requested")
    ).selectExpr(
        *("run_at", "requested AS album_id", "item_pos", "items_total", "page_count"),
        *(
            "track_id",
            "track_name",
            "duration_ms",
            "is_explicit",
            "preview_url",
            "primary_artist_id",
        ),
    )


def close_dropped_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close and reopen tracks in an export's dimension based on its complete checks, and return the history."""
    warehouse = create_scratch_warehouse(spark, data_dir, TRACK_DIM)
    follow_track_lists(
        warehouse, read_table(spark, data_dir, ALBUM_RECHECK_PAGES), DRY_RUN_TIME
    )
    return warehouse.read(TRACK_DIM).select(*HISTORY_COLUMNS)
