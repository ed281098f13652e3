"""Full artist credits: the track-to-artist bridge table and the artist collaboration graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackledger.model import MAX_LISTED_ARTISTS
from trackledger.operators.graphs import (
    build_clique_graph,
    connected_components,
    page_rank,
    compute_node_strengths,
)
from trackledger.operators.ranking import newest
from trackledger.session import run_concurrently
from trackledger.sources.exports import read_table, create_scratch_warehouse
from trackledger.sources.scratch import Scratch, materialize
from trackledger.tables import TRACK_RECORDS, Table

TRACK_ARTISTS = Table(
    "dimensions",
    "track_artists",
    {
        "track_id": "string",
        "artist_id": "string",
        "credit_pos": "int",
        "artist_name": "string",
        "is_primary": "boolean",
        "share": "double",
    },
    required=("track_id", "artist_id"),
)


def track_artist_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each track to all artists in its latest record, with credit positions and shares that sum to 1."""
    credits_df = (
        _get_latest_credits(spark, data_dir)
        .selectExpr(
            "track_id",
            "artists",
            "size(array_distinct(array_compact(artists.id))) AS artist_count",
        )
        .selectExpr(
            "track_id", "artist_count", "posexplode(artists) AS (place, artist)"
        )
        .filter("artist.id IS NOT NULL")
    )
    bridge_df = credits_df.groupBy(
        "track_id", F.col("artist.id").alias("artist_id")
    ).agg(
        F.expr("min(place) AS credit_pos"),
        F.expr("min_by(artist.name, place) AS artist_name"),
        F.expr("min(place) = 0 AS is_primary"),
        F.expr("1 / max(artist_count) AS share"),
    )
    return create_scratch_warehouse(spark).store(TRACK_ARTISTS, bridge_df)


def artist_list_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tracks whose truncated artist arrays in the dimension omit artists or misalign IDs and names."""
    return (
        _get_latest_credits(spark, data_dir)
        .withColumn("listed", F.slice("artists", 1, MAX_LISTED_ARTISTS))
        .selectExpr(
            "track_id",
            "size(artists) AS artist_count",
            "array_compact(listed.id) AS all_artist_ids",
            "array_compact(listed.name) AS all_artist_names",
            "size(array_except(array_compact(artists.id), all_artist_ids)) AS lost_artists",
            "exists(listed, artist -> (artist.id IS NULL) != (artist.name IS NULL)) AS misaligned",
        )
        .filter("lost_artists > 0 OR misaligned")
    )


def artist_collaboration_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's connected component in the collaboration graph and number of direct collaborators."""
    # With a single scope every edge has weight 1, so node strength equals the number of collaborators.
    artist_sets_df = materialize(
        _get_artist_ids_per_record(spark, data_dir)
        .selectExpr("0 AS scope", "members")
        .distinct()
    )
    # A star centered on each set's first artist yields the same connected components as a full clique.
    star_edges_df = artist_sets_df.selectExpr(
        "get(members, 0) AS a", "explode(members) AS b"
    )
    components_df, graph = run_concurrently(
        spark,
        lambda: connected_components(star_edges_df),
        lambda: build_clique_graph(artist_sets_df, Scratch(spark)),
    )
    artists_df = (
        star_edges_df.selectExpr("b AS node")
        .distinct()
        .join(components_df, "node", "left")
    )
    return artists_df.join(compute_node_strengths(graph), "node", "left").selectExpr(
        "node AS artist_id",
        "coalesce(least, node) AS group_id",
        "coalesce(size, 1) AS group_size",
        "coalesce(strength, 0) AS partner_count",
    )


def artist_collaboration_rank(
    spark: SparkSession, data_dir: str, steps: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute artist PageRank, weighting each edge by the number of tracks that credit both artists together.

    A track counts once per edge, even if its credited artists changed over time.
    """
    with Scratch(spark) as scratch:
        artist_sets_df = (
            _get_artist_ids_per_record(spark, data_dir)
            .filter("size(members) > 1")
            .withColumnRenamed("track_id", "scope")
        )
        ranks_df = page_rank(
            build_clique_graph(scratch.keep(artist_sets_df.distinct()), scratch),
            steps,
            damping,
        )
    return ranks_df.selectExpr("node AS artist_id", "strength AS link_weight", "score")


def _get_latest_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    records_df = read_table(spark, data_dir, TRACK_RECORDS).filter("id IS NOT NULL")
    return newest(records_df, ["id"], ["run_at", "record_no"]).selectExpr(
        "id AS track_id", "artists"
    )


def _get_artist_ids_per_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's ``track_id`` and its sorted, distinct artist IDs as ``members``."""
    records_df = read_table(spark, data_dir, TRACK_RECORDS).filter("id IS NOT NULL")
    return records_df.selectExpr(
        "id AS track_id",
        "sort_array(array_distinct(array_compact(artists.id))) AS members",
    )
