"""Catalog queries: current state, point-in-time lookups, and rollups by album and release month."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackledger.functions.times import timestamp_ntz_lit
from trackledger.model import ATTRIBUTE_NAMES, EFFECTIVE_START, VALIDITY, VERSION_NUMBER
from trackledger.operators.temporal import get_current_rows, join_as_of, get_rows_as_of
from trackledger.sources.exports import read_table
from trackledger.tables import TRACK_DIM, TRACK_RECORDS


def current_track_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each track's current row with its first-seen timestamp and version count."""
    dim_df = read_table(spark, data_dir, TRACK_DIM)
    track_stats_df = dim_df.groupBy("track_id").agg(
        F.min(EFFECTIVE_START).alias("first_seen"), F.count("*").alias("version_count")
    )
    catalog_df = get_current_rows(dim_df).join(track_stats_df, "track_id")
    return catalog_df.selectExpr(
        "track_sk",
        *ATTRIBUTE_NAMES,
        f"{EFFECTIVE_START} AS current_since",
        "first_seen",
        "version_count",
    )


def dimension_as_of(
    spark: SparkSession, data_dir: str, moment: datetime = datetime(2024, 5, 1, 12)
) -> DataFrame:
    """Return the version of each track that was effective at ``moment``."""
    snapshot_df = get_rows_as_of(
        read_table(spark, data_dir, TRACK_DIM), timestamp_ntz_lit(moment)
    )
    return snapshot_df.select("track_sk", *ATTRIBUTE_NAMES, "row_hash", *VALIDITY)


def point_in_time_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each feed record to the track version effective at its run time, or report why none matched."""
    records_df = read_table(spark, data_dir, TRACK_RECORDS).selectExpr(
        "record_no", "id AS track_id", "run_at"
    )
    dim_df = read_table(spark, data_dir, TRACK_DIM)
    return join_as_of(
        records_df, "run_at", "record_no", dim_df, [VERSION_NUMBER, "popularity"]
    ).selectExpr(
        *records_df.columns,
        "version.track_sk",
        f"version.{VERSION_NUMBER}",
        "version.popularity AS dim_popularity",
        """CASE WHEN track_id IS NULL THEN 'no_id'
                WHEN first_start IS NULL THEN 'unknown_track'
                WHEN version IS NOT NULL THEN 'matched'
                WHEN run_at < first_start THEN 'too_early'
                ELSE 'gap' END AS match_state""",
    )


def album_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate current tracks by album, taking the album's name, type and popularity from its latest row."""
    tracks_df = get_current_rows(read_table(spark, data_dir, TRACK_DIM)).filter(
        "album_id IS NOT NULL"
    )
    # Exploding yields one row per artist, so track metrics use only the first row to avoid double counting.
    credits_df = tracks_df.selectExpr(
        "*", "posexplode_outer(all_artist_ids) AS (credit_pos, artist_id)"
    )
    albums_df = (
        credits_df.withColumn("counts", F.expr("coalesce(credit_pos, 0) = 0"))
        .groupBy("album_id")
        .agg(
            F.expr(
                f"max_by(struct(album_name, album_type, popularity), struct({EFFECTIVE_START}, track_sk)) AS newest"
            ),
            F.expr("count_if(counts) AS track_count"),
            F.expr("count_if(counts AND is_explicit) AS explicit_tracks"),
            F.expr("count_if(counts AND preview_url != '') AS preview_tracks"),
            F.expr("sum(IF(counts, duration_ms, NULL)) AS total_duration_ms"),
            F.expr("count(DISTINCT artist_id) AS artist_count"),
        )
    )
    return albums_df.selectExpr("album_id", "newest.*", "* EXCEPT (album_id, newest)")


def release_month_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up current tracks by release year, month and album type, with subtotals.

    Tracks are pre-aggregated by album, so the four rollup levels expand album rows rather than track rows.
    """
    group_columns = ["release_year", "release_month", "album_type"]
    albums_df = (
        get_current_rows(read_table(spark, data_dir, TRACK_DIM))
        .withColumns(
            {
                "release_year": F.year("album_release_date"),
                "release_month": F.month("album_release_date"),
            }
        )
        .groupBy(*group_columns, "album_id")
        .agg(
            F.count("*").alias("tracks"),
            F.sum("popularity").alias("points"),
            F.count("popularity").alias("rated"),
        )
    )
    rollup_df = albums_df.rollup(*group_columns).agg(
        F.expr(
            "elt(1 + bit_count(grouping_id()), 'type', 'month', 'year', 'total') AS level_name"
        ),
        F.expr("sum(tracks) AS track_count"),
        F.expr("count(DISTINCT album_id) AS album_count"),
        F.expr("try_divide(sum(points), sum(rated)) AS mean_popularity"),
    )
    return rollup_df.select(
        "level_name", *group_columns, "track_count", "album_count", "mean_popularity"
    )
