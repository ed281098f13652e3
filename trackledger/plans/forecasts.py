"""Forecasts for the next fetch, used to prioritize requests that are likely to produce new versions.

Both models train on runs before a cutoff date and score runs on or after it. Features use only the timestamp of
the run being scored and data fetched by earlier runs.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackledger.functions.times import timestamp_ntz_lit
from trackledger.model import TRACKED_COLUMNS
from trackledger.operators.learning import fit, linear_score, with_features
from trackledger.operators.ordering import KeyedWindow
from trackledger.operators.ranking import newest
from trackledger.operators.records import flatten_records, filter_valid_records
from trackledger.sources.exports import read_table
from trackledger.sources.scratch import materialize
from trackledger.tables import TRACK_RECORDS

TRAINED_UNTIL = datetime(2024, 7, 1)

_DAYS_SINCE_LAST_SEEN = "least(datediff(run_at, album.last.run_at), 365)"
_POPULARITY_LEVEL = "(1 + least(greatest(album.last.popularity, 0), 100))"
# Popularity is refreshed every few days; this approximates the probability of a refresh since the album was last seen.
_REFRESH_FACTOR = f"(1 - exp(-{_DAYS_SINCE_LAST_SEEN} / 4))"
# Album age when first seen in the feed. A much older release date indicates a reissue, which starts like a new release.
_LEAD_DAYS = "datediff(album.first_seen, album.last.album_release_date)"
_AGE_AT_FIRST_SEEN = f"IF({_LEAD_DAYS} BETWEEN 0 AND 99, {_LEAD_DAYS}, 2)"
# Popularity grows in the first few days; this approximates the fraction of growth remaining at the last known value.
_REMAINING_GROWTH = (
    f"exp(-({_AGE_AT_FIRST_SEEN} + datediff(album.moved_at, album.first_seen)) / 5)"
)
_CHANGES_PER_DAY = (
    "coalesce(album.moves / (datediff(album.last.run_at, album.first_seen) + 5), 0.2D)"
)

# Features are rounded and have narrow ranges, which bounds the number of distinct feature vectors (cells) in training.
_POPULARITY_FEATURES = (
    f"round({_REFRESH_FACTOR}, 1)",
    f"round({_REFRESH_FACTOR} * {_REMAINING_GROWTH}, 2)",
    f"round(ln(1 + {_DAYS_SINCE_LAST_SEEN} / 30) * {_POPULARITY_LEVEL})",
)
_CHANGE_FEATURES = (
    "int((album.last.popularity != previous.popularity) IS TRUE)",
    "int(previous.has_gaps)",
    f"round(ln({_REFRESH_FACTOR} + 0.02), 1)",
    f"round(ln({_CHANGES_PER_DAY}), 1)",
    f"round({_REFRESH_FACTOR} * tanh({_POPULARITY_LEVEL} * ({_REMAINING_GROWTH} + {_DAYS_SINCE_LAST_SEEN} / 200)), 1)",
    f"round(log2({_POPULARITY_LEVEL}))",
)


def predict_track_change(
    spark: SparkSession, data_dir: str, trained_until: datetime = TRAINED_UNTIL
) -> DataFrame:
    """Return whether the row hash changed, and the predicted change probability, for each repeat fetch of a track.

    Most changes are to popularity, which a track inherits from its album. The logistic regression therefore relies
    mainly on album history, and sample weights sum to one per album and run.
    """
    examples = with_features(
        materialize(_get_repeat_observations(_read_valid_records(spark, data_dir))),
        _CHANGE_FEATURES,
    )
    is_training = F.col("run_at") < timestamp_ntz_lit(trained_until)
    training_data = (
        examples.filter(is_training)
        .groupBy("album_id", "run_at", "cell", F.expr("double(changed) AS label"))
        .agg(
            F.expr(
                "CAST(count(*) / sum(count(*)) OVER (PARTITION BY album_id, run_at) AS DECIMAL(8, 6)) AS share"
            )
        )
        .groupBy("cell", "label")
        .agg(F.expr("double(sum(share)) AS weight"))
    )
    model = fit(
        LogisticRegression(family="binomial", regParam=0.001, tol=1e-4), training_data
    )
    probability = 1 / (1 + F.exp(-linear_score(model)))
    return examples.filter(~is_training).select(
        "track_id", "run_at", "changed", probability.alias("change_probability")
    )


def predict_album_popularity(
    spark: SparkSession, data_dir: str, trained_until: datetime = TRAINED_UNTIL
) -> DataFrame:
    """Return the actual, previous and predicted popularity for each repeat fetch of an album.

    A linear regression models the change as growth shortly after release plus slow decay proportional to popularity.
    """
    albums = _build_album_history_features(
        _get_popularity_observations(_read_valid_records(spark, data_dir))
    ).filter("album.last IS NOT NULL")
    examples = with_features(materialize(albums), _POPULARITY_FEATURES)

    is_training = F.col("run_at") < timestamp_ntz_lit(trained_until)
    mean_change = F.expr(
        "sum(bigint(popularity) - album.last.popularity) / count(*) AS label"
    )
    training_data = (
        examples.filter(is_training)
        .groupBy("cell")
        .agg(mean_change, F.expr("double(count(*)) AS weight"))
    )
    model = fit(LinearRegression(solver="normal", regParam=0.01), training_data)
    predictions = examples.filter(~is_training).withColumn(
        "prediction", linear_score(model)
    )
    return predictions.selectExpr(
        *("album_id", "run_at", "popularity"),
        "album.last.popularity AS previous_popularity",
        "least(greatest(album.last.popularity + prediction, 0), 100) AS predicted_popularity",
    )


def _read_valid_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_records(
        flatten_records(read_table(spark, data_dir, TRACK_RECORDS))
    )


def _get_repeat_observations(records: DataFrame) -> DataFrame:
    """Return all but each track's first observation, with ``changed``, ``previous`` values and ``album`` history."""
    expected_non_null_columns = (
        name for name in TRACKED_COLUMNS if name != "preview_url"
    )
    observations = newest(
        records.withColumn(
            "has_gaps",
            F.expr(
                " OR ".join(f"{name} IS NULL" for name in expected_non_null_columns)
            ),
        ),
        ["track_id", "run_at"],
        ["record_no"],
    )
    tracks = materialize(
        KeyedWindow(["track_id"], ["run_at"])
        .scan(observations, previous=["row_hash", "album_id", "popularity", "has_gaps"])
        .selectExpr(
            *(
                "track_id",
                "run_at",
                "record_no",
                "album_id",
                "popularity",
                "album_release_date",
            ),
            "previous.row_hash != row_hash AS changed",
            "struct(previous.album_id, previous.popularity, previous.has_gaps) AS previous",
        )
    )
    join_keys = ["album_id", "run_at"]
    repeat_observations = tracks.filter("changed IS NOT NULL").select(
        "track_id", "run_at", "changed", "previous", "previous.album_id"
    )
    albums = _build_album_history_features(
        _get_popularity_observations(tracks).unionByName(
            repeat_observations.select(*join_keys), allowMissingColumns=True
        )
    )
    return repeat_observations.join(
        albums.select(*join_keys, "album"), join_keys, "left"
    )


def _get_popularity_observations(records: DataFrame) -> DataFrame:
    with_popularity = records.filter("popularity IS NOT NULL")
    return with_popularity.select(
        "album_id", "run_at", "record_no", "popularity", "album_release_date"
    )


def _build_album_history_features(album_runs: DataFrame) -> DataFrame:
    """Return one row per album and run in ``album_runs``, with an ``album`` struct of features from earlier runs.

    The struct holds the ``last`` observation, the ``first_seen`` time, the popularity change count (``moves``) and
    the time of the latest change (``moved_at``). Rows with null popularity receive features but do not count as
    observations.
    """
    history_window = (
        Window.partitionBy("album_id")
        .orderBy("run_at")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    observation = F.when(
        F.isnotnull("popularity"),
        F.struct("run_at", "popularity", "album_release_date"),
    )
    changed_at = F.expr(
        "IF(popularity IS NOT NULL AND NOT popularity <=> last.popularity, run_at, NULL)"
    )
    history_features = F.struct(
        "last",
        F.min(changed_at).over(history_window).alias("first_seen"),
        F.count(changed_at).over(history_window).alias("moves"),
        F.max(changed_at).over(history_window).alias("moved_at"),
    )
    return (
        newest(
            album_runs.filter("album_id IS NOT NULL"),
            ["album_id", "run_at"],
            ["record_no"],
        )
        .withColumn("last", F.last(observation, ignorenulls=True).over(history_window))
        .select("album_id", "run_at", "popularity", history_features.alias("album"))
    )
