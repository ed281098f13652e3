"""Reports on catalog changes over time, derived from the track dimension's version history."""

from __future__ import annotations

import dataclasses
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackledger.functions.times import timestamp_ntz_lit, seconds_between
from trackledger.model import ATTRIBUTE_NAMES, END, EFFECTIVE_START, TRACKED_COLUMNS
from trackledger.operators.ordering import (
    KeyedWindow,
    apply_with_skew_handling,
    with_lag_and_lead,
)
from trackledger.operators.ranking import newest
from trackledger.operators.series import fill_missing_days
from trackledger.operators.temporal import history_window, get_rows_as_of
from trackledger.plans.backfill import build_artist_history
from trackledger.sources.exports import read_table
from trackledger.sources.scratch import materialize
from trackledger.tables import TRACK_DIM, TRACK_RECORDS

# Accuracy for percentile_approx: the relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def snapshot_diff(
    spark: SparkSession,
    data_dir: str,
    old: datetime = datetime(2024, 4, 1),
    new: datetime = datetime(2024, 6, 1),
) -> DataFrame:
    """Return the tracks added, removed or changed between two timestamps, listing the changed attributes."""
    dim_df = read_table(spark, data_dir, TRACK_DIM)
    old_df, new_df = (
        get_rows_as_of(dim_df, timestamp_ntz_lit(as_of)).select(
            "track_id", F.struct("track_sk", *ATTRIBUTE_NAMES[1:]).alias(side)
        )
        for side, as_of in (("old", old), ("new", new))
    )
    diff_exprs = ", ".join(
        f"IF(old.{name} <=> new.{name}, NULL, '{name}')" for name in ATTRIBUTE_NAMES[1:]
    )
    return (
        old_df.join(new_df, "track_id", "full")
        .selectExpr(
            "track_id",
            "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change_type",
            "old.track_sk AS old_track_sk",
            "new.track_sk AS new_track_sk",
            f"IF(change_type = 'changed', concat_ws(',', {diff_exprs}), NULL) AS changed_attributes",
        )
        .filter("NOT changed_attributes <=> ''")
    )


def attribute_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a change feed with one row per tracked attribute change, with old and new values as strings."""
    versions_df = read_table(spark, data_dir, TRACK_DIM).select(
        "track_sk", "track_id", EFFECTIVE_START, *TRACKED_COLUMNS
    )
    stack_args = ", ".join(
        f"'{name}', CAST(previous.{name} AS STRING), CAST({name} AS STRING)"
        for name in TRACKED_COLUMNS
    )
    return (
        with_lag_and_lead(versions_df, history_window(), previous=TRACKED_COLUMNS)
        .filter("previous IS NOT NULL")
        .selectExpr(
            "*",
            f"stack({len(TRACKED_COLUMNS)}, {stack_args}) AS (attribute, old_value, new_value)",
        )
        .filter("NOT old_value <=> new_value")
        .selectExpr(
            "track_sk",
            "attribute",
            "track_id",
            f"{EFFECTIVE_START} AS changed_at",
            "old_value",
            "new_value",
        )
    )


def reverted_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return versions that revert a track to an earlier state, which suggests a flapping source feed."""

    def with_previous_same_hash(df: DataFrame, window: KeyedWindow) -> DataFrame:
        numbered_df = window.scan(df, following=[EFFECTIVE_START]).withColumnRenamed(
            "place", "position"
        )
        hash_window = dataclasses.replace(window, key=["track_id", "row_hash"])
        return hash_window.scan(
            numbered_df, previous=["track_sk", "position", "following"]
        )

    versions_df = read_table(spark, data_dir, TRACK_DIM).select(
        "track_sk", "track_id", "row_hash", EFFECTIVE_START
    )
    return (
        apply_with_skew_handling(versions_df, history_window(), with_previous_same_hash)
        .selectExpr(
            "track_sk",
            "track_id",
            "previous.track_sk AS earlier_track_sk",
            "position - previous.position - 1 AS rows_between",
            f"previous.following.{EFFECTIVE_START} AS left_at",
            f"{EFFECTIVE_START} AS returned_at",
        )
        .filter("rows_between > 0")
    )


def time_weighted_popularity(
    spark: SparkSession, data_dir: str, horizon: datetime = datetime(2024, 7, 1)
) -> DataFrame:
    """Compute each track's time-weighted average and peak popularity up to ``horizon``."""

    def aggregate_popularity(df: DataFrame, window: KeyedWindow) -> DataFrame:
        return (
            window.scan(df, following=[EFFECTIVE_START])
            .withColumn(
                "until",
                F.least(
                    END, f"following.{EFFECTIVE_START}", timestamp_ntz_lit(horizon)
                ),
            )
            .filter(f"popularity IS NOT NULL AND until > {EFFECTIVE_START}")
            .withColumn("seconds", seconds_between(EFFECTIVE_START, "until"))
            .groupBy("track_id")
            .agg(
                F.expr("double(sum(seconds)) AS covered_seconds"),
                F.expr(
                    "double(sum(seconds * popularity)) / double(sum(seconds)) AS mean_popularity"
                ),
                F.expr("max(popularity) AS peak_popularity"),
                F.expr(
                    f"min_by({EFFECTIVE_START}, struct(-bigint(popularity), {EFFECTIVE_START})) AS peak_from"
                ),
            )
        )

    versions_df = read_table(spark, data_dir, TRACK_DIM).select(
        "track_sk", "track_id", "popularity", EFFECTIVE_START, END
    )
    return apply_with_skew_handling(
        versions_df.filter(F.col(EFFECTIVE_START) < timestamp_ntz_lit(horizon)),
        history_window(),
        aggregate_popularity,
    )


def daily_version_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count opened versions, closed versions, new tracks and end-of-day active tracks per calendar day.

    Versions are never exploded over their date ranges. Events are aggregated to one row per track and day, so the
    number of days bounds each window partition. A track counts +1 on the day it becomes active and -1 on the day
    it becomes inactive.
    """
    spans_midnight = f"int({END} IS NULL OR date({END}) > date({EFFECTIVE_START}))"
    track_days_df = (
        read_table(spark, data_dir, TRACK_DIM)
        .selectExpr(
            "track_id",
            f"""stack(2, date({EFFECTIVE_START}), 1, 0, {spans_midnight}, date({END}), 0, 1, -{spans_midnight})
                AS (activity_date, opened, closed, covering)""",
        )
        .filter("activity_date IS NOT NULL")
        .groupBy("track_id", "activity_date")
        .agg(*(F.sum(name).alias(name) for name in ("opened", "closed", "covering")))
    )
    cumulative_window = Window.partitionBy("track_id").orderBy("activity_date")
    daily_df = (
        track_days_df.withColumns(
            {
                f"{name}_so_far": F.sum(name).over(cumulative_window)
                for name in ("opened", "covering")
            }
        )
        .groupBy("activity_date")
        .agg(
            F.expr("sum(opened) AS opened"),
            F.expr("sum(closed) AS closed"),
            F.expr("count_if(opened > 0 AND opened = opened_so_far) AS new_tracks"),
            F.expr(
                "sum(int(covering_so_far > 0) - int(covering_so_far > covering)) AS activated"
            ),
        )
        .selectExpr(
            "*",
            "min(IF(opened > 0, activity_date, NULL)) OVER () AS first_day",
            "max(IF(opened > 0, activity_date, NULL)) OVER () AS last_day",
        )
    )
    in_range_df = daily_df.filter("activity_date BETWEEN first_day AND last_day").drop(
        "first_day", "last_day"
    )
    return fill_missing_days(in_range_df, "activity_date").selectExpr(
        "* EXCEPT (activated)",
        "sum(activated) OVER (ORDER BY activity_date) AS active_tracks",
    )


def month_end_artist_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each primary artist's catalog as of the end of every month."""
    dim_df = read_table(spark, data_dir, TRACK_DIM)
    final_month = dim_df.select(F.trunc(F.max(EFFECTIVE_START), "month")).scalar()
    month_bounds = {
        "first_month": F.trunc(EFFECTIVE_START, "month"),
        "last_month": F.least(F.add_months(F.trunc(END, "month"), -1), final_month),
    }
    monthly_versions_df = (
        dim_df.withColumns(month_bounds)
        .filter("first_month <= last_month")
        .withColumn(
            "month_start",
            F.expr("explode(sequence(first_month, last_month, INTERVAL 1 MONTH))"),
        )
    )
    return (
        newest(
            monthly_versions_df,
            ["track_id", "month_start"],
            [EFFECTIVE_START, "track_sk"],
        )
        .groupBy("month_start", "primary_artist_id")
        .agg(
            F.count("*").alias("track_count"),
            F.count_distinct("album_id").alias("album_count"),
            F.sum("duration_ms").alias("total_duration_ms"),
            F.avg("popularity").alias("mean_popularity"),
        )
    )


def track_versions_by_artist_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split track versions at each primary artist name change, labeling each interval with the name in effect."""
    # Materialize so that the join can broadcast the periods or split partitions skewed by artists with many tracks.
    artist_periods_df = materialize(
        build_artist_history(read_table(spark, data_dir, TRACK_RECORDS)).selectExpr(
            "artist_id",
            "artist_name",
            f"{EFFECTIVE_START} AS named_from",
            f"{END} AS named_to",
        )
    )
    return (
        read_table(spark, data_dir, TRACK_DIM)
        .join(artist_periods_df, F.expr("primary_artist_id = artist_id"))
        .withColumns(
            {
                "valid_from": F.greatest(EFFECTIVE_START, "named_from"),
                "valid_to": F.least(END, "named_to"),
            }
        )
        .filter("valid_to IS NULL OR valid_from < valid_to")
        .select(
            "track_sk", "valid_from", "valid_to", "track_id", "artist_id", "artist_name"
        )
    )


def approx_version_lifetime_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate lifetime percentiles, in seconds, of closed versions per album type."""
    lifetimes_df = (
        read_table(spark, data_dir, TRACK_DIM)
        .filter(f"{END} > {EFFECTIVE_START}")
        .select(
            "album_type",
            seconds_between(EFFECTIVE_START, END).cast("bigint").alias("seconds"),
        )
    )
    percentiles = (50, 90, 99)
    quantiles = F.percentile_approx(
        "seconds", [percentile / 100 for percentile in percentiles], _QUANTILE_ACCURACY
    )
    return lifetimes_df.groupBy("album_type").agg(
        F.count("*").alias("version_count"),
        *(
            quantiles[index].alias(f"p{percentile}_seconds")
            for index, percentile in enumerate(percentiles)
        ),
    )
