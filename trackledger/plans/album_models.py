"""Album models: type classification from track features, and segmentation by popularity curve."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackledger.functions.times import timestamp_ntz_lit
from trackledger.model import EFFECTIVE_START
from trackledger.operators.clustering import Centroid, fit_curve_centroids
from trackledger.operators.learning import fit, with_features
from trackledger.operators.records import flatten_records, filter_valid_records
from trackledger.plans.forecasts import TRAINED_UNTIL
from trackledger.sources.exports import read_table
from trackledger.sources.scratch import materialize
from trackledger.tables import TRACK_DIM, TRACK_RECORDS

ALBUM_TYPES = ("single", "album", "compilation")
# Cap on track and lead artist counts; higher values add no information about the album type.
_MIN_SAMPLE_SIZE = 31

# The ages, in days since release, at which an album's popularity curve is sampled.
CURVE_DAYS = (3, 7, 14, 28, 56, 112, 224)
# Minimum change, as a fraction of the album's peak, that counts as a rise or fall.
_SIGNIFICANT_CHANGE = 0.2
# Share of a segment's albums that must reach an age for it to affect the label, so a few old albums cannot change it.
_MIN_LABEL_SHARE = 0.1


def infer_album_type(
    spark: SparkSession, data_dir: str, trained_until: datetime = TRAINED_UNTIL
) -> DataFrame:
    """Predict the type of each album that is unlabelled or was first fetched at or after ``trained_until``.

    A decision tree is trained on the remaining albums, using track count and lead artist count as features.
    """
    records_df = filter_valid_records(
        flatten_records(read_table(spark, data_dir, TRACK_RECORDS))
    ).filter("album_id IS NOT NULL")
    tracks_df = records_df.groupBy("album_id", "track_id").agg(
        F.expr(
            "max(struct(run_at, record_no, lower(album_type) AS type, primary_artist_id)) AS newest"
        ),
        F.expr("min(run_at) AS first_seen"),
    )
    albums_df = tracks_df.groupBy("album_id").agg(
        F.expr(
            f"IF(max(newest).type IN {ALBUM_TYPES}, max(newest).type, NULL) AS known_type"
        ),
        F.expr("min(first_seen) AS first_seen"),
        F.expr("count(*) AS track_count"),
        F.expr("count(DISTINCT newest.primary_artist_id) AS lead_artists"),
    )
    features = [
        f"least({count_col}, {_MIN_SAMPLE_SIZE})"
        for count_col in ("track_count", "lead_artists")
    ]
    album_types = F.lit(list(ALBUM_TYPES))
    examples_df = with_features(materialize(albums_df), features).withColumn(
        "label", F.array_position(album_types, F.col("known_type")) - 1.0
    )

    is_training = F.isnotnull("known_type") & (
        F.col("first_seen") < timestamp_ntz_lit(trained_until)
    )
    classifier = DecisionTreeClassifier(
        maxDepth=3, maxBins=_MIN_SAMPLE_SIZE + 1, seed=0
    )
    model = fit(
        classifier,
        examples_df.filter(is_training)
        .groupBy("cell", "label")
        .agg(F.expr("double(count(*)) AS weight")),
    )
    scored_df = (
        model.transform(examples_df)
        if model
        else examples_df.withColumn("prediction", F.lit(0))
    )
    predicted_type = F.get(album_types, F.col("prediction").cast("int")).alias(
        "predicted_type"
    )
    return scored_df.filter(~is_training).select(
        "album_id", "track_count", "known_type", predicted_type
    )


def popularity_curve_segments(
    spark: SparkSession, data_dir: str, segments: int = 6
) -> DataFrame:
    """Cluster albums by the shape of their post-release popularity curve using k-means.

    An album's ``curve`` is its popularity at each age in ``CURVE_DAYS``, normalized by its ``peak_popularity``.
    Centroids are fitted to all albums with enough data, and each album is assigned to the nearest one. Both steps
    use only the ages the album has reached. Segments are labelled by centroid shape, so several may share a label.
    Albums that were observed in only one age bucket, or have reached only one age, have too little data and are
    assigned to segment 0, ``too_few_sightings``.
    """
    curves_df = materialize(
        build_popularity_curves(read_table(spark, data_dir, TRACK_DIM))
    )
    has_enough_data = F.expr("seen_stretches > 1 AND size(curve) > 1")
    centroids = _fit_centroids(curves_df.filter(has_enough_data), segments)
    labels = ["too_few_sightings", *map(_segment_name, centroids)]
    distances = F.array(
        *(_squared_distance(centroid.levels) for centroid in centroids)
    ).cast("array<double>")
    nearest_segment = F.array_position(distances, F.array_min(distances)).cast("int")
    return (
        curves_df.withColumn(
            "segment_no", F.when(has_enough_data, nearest_segment).otherwise(0)
        )
        .withColumn("segment", F.get(F.lit(labels), F.col("segment_no")))
        .select(
            "album_id",
            "segment_no",
            "segment",
            "peak_popularity",
            "seen_stretches",
            "curve",
        )
    )


def _fit_centroids(curves_df: DataFrame, segments: int) -> list[Centroid]:
    """Fit k-means centroids to the curves, returning an empty list if there are none.

    Quantizing to steps of 0.2 maps any number of curves to fewer than 240,000 cells; only their counts are collected.
    """
    quantized_curve = F.expr("transform(curve, level -> round(level * 5) / 5) AS cell")
    cell_counts = sorted(curves_df.groupBy(quantized_curve).count().collect())
    return fit_curve_centroids(
        [row["cell"] for row in cell_counts],
        [row["count"] for row in cell_counts],
        segments,
    )


def _segment_name(centre: Centroid) -> str:
    num_ages = sum(
        album_count >= _MIN_LABEL_SHARE * centre.weights[0]
        for album_count in centre.weights
    )
    return classify_curve_shape(centre.levels[:num_ages])


def _squared_distance(centre: Sequence[float]) -> Column:
    """Return the squared Euclidean distance from ``curve`` to a centroid, over the ages present in both."""
    diffs = (
        F.coalesce(F.get("curve", index) - level, F.lit(0.0))
        for index, level in enumerate(centre)
    )
    return sum(diff * diff for diff in diffs)


def build_popularity_curves(dimension_df: DataFrame) -> DataFrame:
    """Compute each album's popularity at the ages in ``CURVE_DAYS``, normalized by the peak of those values.

    Each curve is truncated to the ages the album had reached by the dimension's latest effective start.
    """
    as_of_date = F.lit(
        dimension_df.agg(F.max(EFFECTIVE_START).cast("date")).first()[0]
    ).cast("date")
    max_age = F.max(F.datediff(as_of_date, "album_release_date"))
    ages_reached = 1 + sum((max_age >= day).cast("int") for day in CURVE_DAYS[1:])
    age_bucket_sql = " + ".join(f"int(age > {day})" for day in CURVE_DAYS[:-1])
    albums_df = (
        dimension_df.withColumn(
            "age", F.datediff(F.col(EFFECTIVE_START).cast("date"), "album_release_date")
        )
        .filter("album_id IS NOT NULL AND popularity >= 0 AND age >= 0")
        .groupBy("album_id")
        .agg(
            F.slice(
                F.array(*map(_interpolate_popularity, CURVE_DAYS)), 1, ages_reached
            ).alias("levels"),
            F.expr(f"bit_count(bit_or(1 << ({age_bucket_sql}))) AS seen_stretches"),
        )
    )
    return albums_df.withColumn("peak_popularity", F.array_max("levels")).selectExpr(
        "* EXCEPT (levels)",
        "transform(levels, level -> coalesce(try_divide(level, peak_popularity), 1)) AS curve",
    )


def _interpolate_popularity(day: int) -> Column:
    """Interpolate popularity between the versions around age ``day``, or use the nearest if one side is missing.

    A version starts when a change is detected, which may be long after it happened. Forward-filling the old value
    would make every rarely fetched album look like a slow riser, so popularity is interpolated linearly in log age.
    """
    before = f"max(IF(age <= {day}, struct(age, track_sk, popularity), NULL))"
    after = f"min(IF(age > {day}, struct(age, track_sk, popularity), NULL))"
    weight = f"(log1p({day}) - log1p({before}.age)) / (log1p({after}.age) - log1p({before}.age))"
    interpolated = (
        f"{before}.popularity + ({after}.popularity - {before}.popularity) * {weight}"
    )
    return F.expr(f"coalesce({interpolated}, {before}.popularity, {after}.popularity)")


def classify_curve_shape(curve: Sequence[float]) -> str:
    """Return the shape label for a curve sampled at ``CURVE_DAYS`` or a prefix of it."""
    peak = max(curve)
    near_peak_days = [
        day
        for day, level in zip(CURVE_DAYS, curve)
        if peak - level < _SIGNIFICANT_CHANGE
    ]
    if near_peak_days[0] > 14:
        return "slow_riser"
    if peak - curve[-1] >= _SIGNIFICANT_CHANGE:
        return "quick_fade" if near_peak_days[-1] <= 28 else "slow_fade"
    return "quick_riser" if near_peak_days[0] > CURVE_DAYS[0] else "steady"
