"""Entity resolution: cluster track IDs that are separate releases of the same recording."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackledger.operators.graphs import connected_components
from trackledger.operators.temporal import get_current_rows
from trackledger.sources.exports import read_table
from trackledger.sources.scratch import materialize
from trackledger.tables import TRACK_DIM


def same_recording_clusters(
    spark: SparkSession, data_dir: str, tolerance_ms: int = 2000
) -> DataFrame:
    """Return each current track with the ID (minimum track ID) and size of its recording cluster.

    Two tracks match if they share a preview URL, or share a primary artist and name (trimmed, case-insensitive)
    with durations at most ``tolerance_ms`` apart. Clusters are the connected components of the match graph.
    """
    tracks_df = materialize(
        get_current_rows(read_table(spark, data_dir, TRACK_DIM)).selectExpr(
            "track_id",
            "preview_url",
            "primary_artist_id",
            "lower(trim(track_name)) AS title",
            "duration_ms",
        )
    )
    clusters_df = connected_components(
        _build_match_edges(tracks_df, tolerance_ms)
    ).withColumnRenamed("node", "track_id")
    return tracks_df.join(clusters_df, "track_id", "left").selectExpr(
        "track_id",
        "coalesce(least, track_id) AS cluster_id",
        "coalesce(size, 1) AS cluster_size",
    )


def _build_match_edges(tracks_df: DataFrame, tolerance_ms: int) -> DataFrame:
    """Build at most three edges per track, preserving the connected components of the full match graph.

    Durations are bucketed into bands spanning the tolerance. Tracks sharing a preview URL, or an artist, title and
    band, all match, so each is linked to the group's minimum track ID. Adjacent bands are linked if their closest
    durations are within tolerance. That window holds one row per band, regardless of how many tracks share a title.
    """
    with_preview_df = tracks_df.filter("preview_url != ''")
    previews_df = with_preview_df.groupBy("preview_url").agg(
        F.min("track_id").alias("anchor"), F.count("*").alias("size")
    )

    blocking_keys = ["primary_artist_id", "title"]
    banded_tracks_df = tracks_df.filter(
        "title != '' AND primary_artist_id IS NOT NULL AND duration_ms IS NOT NULL"
    ).withColumn("band", F.floor(F.col("duration_ms") / (tolerance_ms + 1)))
    band_window = Window.partitionBy(*blocking_keys).orderBy("band")
    is_within_tolerance = (
        F.min("duration_ms").cast("bigint")
        - F.lag(F.max("duration_ms")).over(band_window)
        <= tolerance_ms
    )
    bands_df = banded_tracks_df.groupBy(*blocking_keys, "band").agg(
        F.min("track_id").alias("anchor"),
        F.count("*").alias("size"),
        F.when(is_within_tolerance, F.lag(F.min("track_id")).over(band_window)).alias(
            "anchor_below"
        ),
    )

    # Materialize so the joins can broadcast these or split partitions skewed by a very common preview URL or title.
    shared_previews_df = materialize(previews_df.filter("size > 1"))
    linked_bands_df = materialize(
        bands_df.filter("size > 1 OR anchor_below IS NOT NULL")
    )
    return (
        linked_bands_df.selectExpr("anchor AS a", "anchor_below AS b")
        .union(
            banded_tracks_df.join(linked_bands_df, [*blocking_keys, "band"]).select(
                "anchor", "track_id"
            )
        )
        .union(
            with_preview_df.join(shared_previews_df, "preview_url").select(
                "anchor", "track_id"
            )
        )
    )
