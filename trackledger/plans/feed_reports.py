"""Reports on fetched records: volume, late arrivals, popularity gains and sketch-based estimates."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackledger.functions.times import seconds_between
from trackledger.operators.ranking import top_n_per_key
from trackledger.operators.series import fill_missing_days
from trackledger.operators.spreading import broadcast_if_small
from trackledger.sources.exports import read_table, create_scratch_warehouse
from trackledger.sources.scratch import materialize
from trackledger.tables import TRACK_RECORDS, Table

_SKETCH_COLUMNS = ("tracks", "albums", "artists")
# 2 ** 14 registers: 8 kB per sketch, with a standard error of 0.8%.
_SKETCH_PRECISION = 14
# A frequent-items sketch with n slots has a maximum count error of 3.5 / n of the total row count.
_SLOTS_PER_HOT_KEY = 40
_SKETCH_MERGE_GROUPS = 256

DAILY_SKETCHES = Table(
    "summaries",
    "daily_sketches",
    {
        "day": "date",
        "record_count": "bigint",
        **dict.fromkeys(_SKETCH_COLUMNS, "binary"),
    },
)


def daily_feed_volume_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days with missed or repeated runs and compare daily volume with the median of the previous 7 days."""
    records = read_table(spark, data_dir, TRACK_RECORDS).withColumn(
        "run_date", F.to_date("run_at")
    )
    run_counts = records.groupBy("run_date").agg(
        F.expr("count(DISTINCT run_at) AS run_count"),
        F.expr("count(*) AS record_count"),
    )
    track_counts = records.groupBy("run_date").agg(
        F.expr("count(DISTINCT id) AS track_count")
    )
    daily_counts = fill_missing_days(
        run_counts.join(track_counts, "run_date"), "run_date"
    )
    trailing_week_window = "ORDER BY run_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING"
    return daily_counts.selectExpr(
        "*",
        "CASE run_count WHEN 0 THEN 'missed' WHEN 1 THEN 'ok' ELSE 'repeated' END AS status",
        f"percentile(record_count, 0.5) OVER ({trailing_week_window}) AS usual_count",
    ).withColumn("volume_ratio", F.try_divide("record_count", "usual_count"))


def late_record_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of late-arriving records and the maximum delay for each run.

    A record is late if and only if it arrived after the first record of a later run, and a run's last record has
    the longest delay. Only each run's first and last arrival need ordering, which avoids sorting all records.
    """
    records = read_table(spark, data_dir, TRACK_RECORDS)
    run_bounds = records.groupBy("run_at").agg(
        F.count("*").alias("record_count"),
        F.min("record_no").alias("first_no"),
        F.max("record_no").alias("last_no"),
    )
    later_runs_window = Window.orderBy(F.desc("run_at")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    late_thresholds = materialize(
        run_bounds.withColumn(
            "arrival", F.expr("explode(array_distinct(array(first_no, last_no)))")
        )
        .withColumn(
            "latest_run_by_then", F.max("run_at").over(Window.orderBy("arrival"))
        )
        .filter("arrival = last_no")
        .withColumn("late_after_no", F.min("first_no").over(later_runs_window))
    )
    late_counts = (
        records.join(broadcast_if_small(late_thresholds), "run_at")
        .filter("record_no > late_after_no")
        .groupBy("run_at")
        .agg(
            F.count("*").alias("late_count"),
            F.count_distinct("id").alias("late_tracks"),
        )
    )
    max_delay = F.when(
        F.col("late_count") > 0,
        seconds_between("run_at", "latest_run_by_then").cast("bigint"),
    )
    return (
        late_thresholds.join(late_counts, "run_at", "left")
        .fillna(0, ["late_count", "late_tracks"])
        .select(
            "run_at",
            "record_count",
            "late_count",
            "late_tracks",
            max_delay.alias("max_delay_seconds"),
        )
    )


def weekly_popularity_movers(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the top ``count`` albums by popularity gain between their first and last record of each week."""
    weekly_popularity = (
        read_table(spark, data_dir, TRACK_RECORDS)
        .filter("album.id IS NOT NULL AND popularity IS NOT NULL")
        .groupBy(
            F.trunc("run_at", "week").alias("week_start"),
            F.col("album.id").alias("album_id"),
        )
        .agg(
            F.expr("min_by(popularity, struct(run_at, record_no)) AS first_popularity"),
            F.expr("max_by(popularity, struct(run_at, record_no)) AS last_popularity"),
        )
    )
    gains = weekly_popularity.withColumn(
        "gain", F.expr("CAST(last_popularity AS BIGINT) - first_popularity")
    ).filter("gain > 0")
    ranked = top_n_per_key(gains, ["week_start"], [F.desc("gain"), "album_id"], count)
    return ranked.select(
        "week_start", "place", "album_id", "first_popularity", "last_popularity", "gain"
    )


def daily_sketches(records: DataFrame) -> DataFrame:
    """Compute daily record counts and HyperLogLog sketches of track, album and credited artist IDs."""
    artist_credits = records.selectExpr(
        "to_date(run_at) AS day",
        "id AS tracks",
        "album.id AS albums",
        "posexplode_outer(artists.id) AS (place, artists)",
    )
    # Prefix each ID because the sketch ignores empty strings, which count as IDs here.
    sketch_aggs = (
        F.expr(f"hll_sketch_agg(concat('#', {name}), {_SKETCH_PRECISION}) AS {name}")
        for name in _SKETCH_COLUMNS
    )
    return artist_credits.groupBy("day").agg(
        F.expr("count_if(coalesce(place, 0) = 0) AS record_count"), *sketch_aggs
    )


def approx_distinct_feed_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct tracks, albums and artists per day, per month and overall from stored daily sketches."""
    sketches = create_scratch_warehouse(spark).store(
        DAILY_SKETCHES, daily_sketches(read_table(spark, data_dir, TRACK_RECORDS))
    )
    agg_exprs = [
        F.expr("coalesce(sum(record_count), 0) AS record_count"),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"approx_{name}")
            for name in _SKETCH_COLUMNS
        ),
    ]
    periods = sketches.selectExpr(
        "*",
        "stack(2, 'day', day, 'month', trunc(day, 'month')) AS (period_kind, period_start)",
    )
    grand_total = sketches.agg(F.lit("all"), F.lit(None).cast("date"), *agg_exprs)
    return (
        periods.groupBy("period_kind", "period_start")
        .agg(*agg_exprs)
        .union(grand_total)
    )


def approx_hot_keys(
    spark: SparkSession, data_dir: str, min_share: float = 0.01
) -> DataFrame:
    """Find hot track, album and primary artist keys in a single pass using frequent-items sketches.

    Every key found in at least ``min_share`` of the records is reported, and none below half that threshold. Only
    sketches are shuffled, and they are merged in two stages so that no single task receives all of them.
    """
    sketch_size = math.ceil(_SLOTS_PER_HOT_KEY / min_share)
    keys = read_table(spark, data_dir, TRACK_RECORDS).selectExpr(
        f"spark_partition_id() % {_SKETCH_MERGE_GROUPS} AS merger",
        "stack(3, 'track', id, 'album', album.id, 'artist', get(artists.id, 0)) AS (key_kind, key_value)",
    )
    frequent_keys = (
        keys.groupBy("key_kind", "merger")
        .agg(
            F.expr(f"approx_top_k_accumulate(key_value, {sketch_size}) AS sketch"),
            F.count("*").alias("row_count"),
        )
        .groupBy("key_kind")
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {sketch_size}) AS sketch"),
            F.sum("row_count").alias("total_rows"),
        )
        .selectExpr(
            "key_kind",
            f"inline(approx_top_k_estimate(sketch, {math.ceil(2 / min_share)})) AS (key_value, approx_count)",
            "total_rows",
        )
    )
    return frequent_keys.filter(
        F.isnotnull("key_value")
        & (F.col("approx_count") >= F.col("total_rows") * (0.75 * min_share))
    )
