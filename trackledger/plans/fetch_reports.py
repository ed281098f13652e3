"""Reports on each run's catalog API requests and responses.

Responses are always reduced to one row per run and album first, so the size of a per-album window partition is
bounded by the number of runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackledger.functions.json_values import (
    extract_objects_sql,
    typed,
    cast_variant_sql,
)
from trackledger.model import EFFECTIVE_START
from trackledger.operators.ranking import newest, top_n_per_key
from trackledger.operators.responses import (
    REQUEST_KEY,
    explode_release_items,
    parse_responses,
    parse_valid_responses,
)
from trackledger.operators.spreading import broadcast_if_small
from trackledger.operators.temporal import get_current_rows
from trackledger.sources.exports import read_table
from trackledger.sources.scratch import materialize
from trackledger.tables import (
    ALBUM_DETAILS,
    ALBUM_TRACK_PAGES,
    RELEASE_PAGES,
    TRACK_DIM,
)


def run_outcome_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's album and track counts and its outcome: failed, incomplete, empty or complete."""
    listed_albums = (
        explode_release_items(
            parse_responses(read_table(spark, data_dir, RELEASE_PAGES))
        )
        .groupBy(*REQUEST_KEY)
        .agg(F.expr("any(document IS NOT NULL) AS has_usable_page"))
    )
    details = (
        parse_valid_responses(read_table(spark, data_dir, ALBUM_DETAILS))
        .groupBy(*REQUEST_KEY)
        .agg(F.lit(True).alias("has_details"))
    )
    track_counts = (
        _read_track_pages(spark, data_dir)
        .withColumn("tracks", F.size(F.array_compact("items")))
        .groupBy(*REQUEST_KEY)
        .agg(F.max_by("tracks", "response_id").alias("tracks"))
    )
    run_stats = (
        listed_albums.join(details, REQUEST_KEY, "left")
        .join(track_counts, REQUEST_KEY, "left")
        .groupBy("run_at")
        .agg(
            F.expr("any(has_usable_page) AS has_usable_page"),
            F.expr("count(album_id) AS albums_found"),
            F.expr("count(tracks) FILTER (WHERE has_details) AS albums_fetched"),
            F.expr(
                "coalesce(sum(tracks) FILTER (WHERE has_details), 0) AS tracks_fetched"
            ),
        )
    )
    return run_stats.selectExpr(
        "* EXCEPT (has_usable_page)",
        """CASE WHEN NOT has_usable_page THEN 'failed'
                WHEN albums_fetched < albums_found THEN 'incomplete'
                WHEN tracks_fetched = 0 THEN 'empty'
                ELSE 'complete' END AS outcome""",
    )


def newest_albums_per_run(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Return the ``count`` most recently released albums listed in each run."""
    albums = (
        explode_release_items(
            parse_valid_responses(read_table(spark, data_dir, RELEASE_PAGES))
        )
        .filter("album_id IS NOT NULL")
        .groupBy(*REQUEST_KEY)
        .agg(F.max(typed("item.release_date", "date")).alias("release_date"))
    )
    ranked = top_n_per_key(
        albums, ["run_at"], [F.desc_nulls_last("release_date"), "album_id"], count
    )
    return ranked.select("run_at", "place", "album_id", "release_date")


def album_fetch_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's listed albums that lack valid details or tracks, with the next run that fetched both."""
    listed_albums = explode_release_items(
        parse_valid_responses(read_table(spark, data_dir, RELEASE_PAGES))
    ).filter("album_id IS NOT NULL")
    status_flags = listed_albums.selectExpr(*REQUEST_KEY, "true AS is_listed")
    for flag_name, table in (
        ("details_ok", ALBUM_DETAILS),
        ("tracks_ok", ALBUM_TRACK_PAGES),
    ):
        response_flags = parse_responses(read_table(spark, data_dir, table)).selectExpr(
            *REQUEST_KEY, f"document IS NOT NULL AS {flag_name}"
        )
        status_flags = status_flags.unionByName(
            response_flags, allowMissingColumns=True
        )
    fetch_status = status_flags.groupBy(*REQUEST_KEY).agg(
        *(F.max(c).alias(c) for c in ("is_listed", "details_ok", "tracks_ok"))
    )

    latest_first_window = Window.partitionBy("album_id").orderBy(F.desc("run_at"))
    state_template = (
        "CASE {} WHEN true THEN 'ok' WHEN false THEN 'unusable' ELSE 'absent' END"
    )
    return (
        fetch_status.withColumn(
            "is_fetched", F.expr("(details_ok AND tracks_ok) IS TRUE")
        )
        .withColumn(
            "recovered_at",
            F.expr("min(IF(is_fetched, run_at, NULL))").over(latest_first_window),
        )
        .filter("is_listed AND NOT is_fetched")
        .selectExpr(
            *REQUEST_KEY,
            f"{state_template.format('details_ok')} AS details_state",
            f"{state_template.format('tracks_ok')} AS tracks_state",
            "recovered_at",
        )
    )


def truncated_track_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return albums whose latest track page has fewer tracks than the album total, with the next page URL."""
    pages = _read_track_pages(spark, data_dir).withColumns(
        {
            "items_received": F.size("items"),
            "next_url": typed("document:next", "string"),
        }
    )
    return (
        newest(pages, ["album_id"], ["run_at", "response_id"])
        .filter("items_total > items_received")
        .withColumn("items_missing", F.expr("items_total - items_received"))
        .select(
            "album_id",
            "run_at",
            "items_received",
            "items_total",
            "items_missing",
            "next_url",
        )
    )


def tracks_dropped_from_albums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current tracks missing from their album's latest complete page. Merges never close these rows."""
    complete_pages = (
        _read_track_pages(spark, data_dir)
        .filter("items_total = size(items)")
        .withColumn(
            "listed_ids",
            F.expr(
                f"array_compact(transform(items, item -> {cast_variant_sql('item.id', 'string')}))"
            ),
        )
    )
    # Materialize so the join can broadcast this side or split partitions skewed by very large albums.
    latest_pages = materialize(
        newest(complete_pages, ["album_id"], ["run_at", "response_id"]).select(
            "album_id", "run_at", "listed_ids"
        )
    )
    return (
        get_current_rows(read_table(spark, data_dir, TRACK_DIM))
        .join(latest_pages, "album_id")
        .filter(
            f"{EFFECTIVE_START} < run_at AND NOT array_contains(listed_ids, track_id)"
        )
        .selectExpr(
            "track_id", "track_sk", "track_name", "album_id", "run_at AS checked_at"
        )
    )


def album_listing_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaks of consecutive runs that listed each album, ignoring runs with no valid release page."""
    listings = materialize(
        explode_release_items(
            parse_valid_responses(read_table(spark, data_dir, RELEASE_PAGES))
        )
        .select(*REQUEST_KEY)
        .distinct()
    )
    runs = broadcast_if_small(
        listings.select("run_at")
        .distinct()
        .selectExpr(
            "run_at", "row_number() OVER (ORDER BY run_at DESC) - 1 AS later_runs"
        )
    )
    return (
        listings.filter("album_id IS NOT NULL")
        .join(runs, "run_at")
        .withColumn(
            "streak",
            F.expr(
                "later_runs + row_number() OVER (PARTITION BY album_id ORDER BY run_at)"
            ),
        )
        .groupBy("album_id", "streak")
        .agg(
            F.expr(
                "row_number() OVER (PARTITION BY album_id ORDER BY min(run_at)) AS streak_no"
            ),
            F.expr("min(run_at) AS first_run_at"),
            F.expr("max(run_at) AS last_run_at"),
            F.expr("count(*) AS run_count"),
            F.expr("min(later_runs) = 0 AS is_ongoing"),
        )
        .drop("streak")
    )


def _read_track_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read valid track pages and extract their ``items`` and the album's ``items_total``."""
    pages = parse_valid_responses(read_table(spark, data_dir, ALBUM_TRACK_PAGES))
    items = F.expr(extract_objects_sql("document", "items", "id"))
    return pages.withColumns(
        {"items": items, "items_total": typed("document:total", "int")}
    )
