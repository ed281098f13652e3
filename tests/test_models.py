"""Tests for the models: scoring coverage, accuracy on held-out runs and absence of data leakage."""

from datetime import date, timedelta
from pathlib import Path

import pytest

from tests.awkward import TIMESTAMPS, generate_edge_case_tables
from tests.support import assert_matches_sql, day, record, values, write_export
from trackledger.model import EFFECTIVE_START
from trackledger.plans.album_models import (
    ALBUM_TYPES,
    CURVE_DAYS,
    infer_album_type,
    popularity_curve_segments,
)
from trackledger.plans.common_sql import RECORDS, OBSERVATIONS, latest_per_key
from trackledger.plans.forecasts import predict_album_popularity, predict_track_change

RATED_RECORDS_SQL = f"(FROM {RECORDS} WHERE is_valid AND album_id IS NOT NULL AND popularity IS NOT NULL)"

# For each model: a predicate its predictions must satisfy, and reference SQL for its other output columns.
SCORING_CASES = {
    predict_track_change: (
        "change_probability BETWEEN 0 AND 1",
        f"""SELECT track_id, run_at, row_hash <> lag(row_hash) OVER (PARTITION BY track_id ORDER BY run_at) AS changed
        FROM {OBSERVATIONS} QUALIFY changed IS NOT NULL AND run_at >= '2024-07-01'""",
    ),
    predict_album_popularity: (
        "predicted_popularity BETWEEN 0 AND 100",
        f"""SELECT album_id, run_at, popularity,
            lag(popularity) OVER (PARTITION BY album_id ORDER BY run_at) AS previous_popularity
        FROM {latest_per_key(RATED_RECORDS_SQL, "album_id, run_at", "record_no")}
        QUALIFY previous_popularity IS NOT NULL AND run_at >= '2024-07-01'""",
    ),
    infer_album_type: (
        f"predicted_type IN {ALBUM_TYPES}",
        f"""SELECT album_id, track_count, if(newest_type IN {ALBUM_TYPES}, newest_type, NULL) AS known_type
        FROM (
            SELECT album_id, count(DISTINCT track_id) AS track_count, min(run_at) AS first_seen,
                last(lower(album_type) ORDER BY run_at, record_no) AS newest_type
            FROM {RECORDS} WHERE is_valid AND album_id IS NOT NULL GROUP BY album_id
        )
        WHERE known_type IS NULL OR first_seen >= '2024-07-01'""",
    ),
}


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("model", SCORING_CASES)
def test_every_held_out_row_gets_a_prediction_in_range(spark, request, model, data):
    data_dir = request.getfixturevalue(data)
    predicate, sql = SCORING_CASES[model]
    scored_df = model(spark, data_dir)
    assert_matches_sql(scored_df.drop(scored_df.columns[-1]), sql, data_dir)
    assert scored_df.where(f"({predicate}) IS NOT TRUE").isEmpty()


@pytest.mark.parametrize("model", SCORING_CASES)
def test_predictions_are_valid_with_empty_training_set(spark, awkward_dir, model):
    scored_df = model(spark, awkward_dir, trained_until=day(1))
    assert set(values(scored_df, SCORING_CASES[model][0])) == {(True,)}


def generate_synthetic_records(july_album_type=None):
    """Generate records for three album types released May to July. Half gain popularity early; the rest stay flat."""
    rows = []
    for album_no in range(48):
        released_at = day(1, month=5) + timedelta(album_no * 3 // 2)
        album_type, num_tracks, num_artists = [
            ("single", 1, 1),
            ("album", 6, 1),
            ("compilation", 6, 6),
        ][album_no % 3]
        album = {
            "id": f"a{album_no}",
            "release_date": f"{released_at:%Y-%m-%d}" if album_no % 7 else None,
            "album_type": (released_at.month == 7 and july_album_type)
            or album_type.upper(),
        }
        for age, popularity in {0: 10, 2: 22, 5: 33, 9: 39}.items():
            for track_no in range(num_tracks):
                fields = {
                    "album": album,
                    "artists": [{"id": f"r{track_no % num_artists}"}, None],
                }
                track_record = record(
                    f"t{album_no}-{track_no}",
                    popularity=popularity if album_no % 2 else 3,
                    **fields,
                )
                rows.append({"run_at": released_at + timedelta(age), **track_record})
    edge_cases = [
        {**rows[-1], **fields}
        for fields in ({"id": None}, {"album": None}, {"popularity": None}, {})
    ]
    return [
        {"record_no": record_no, **row}
        for record_no, row in enumerate(rows + edge_cases)
    ]


def test_forecasts_recover_synthetic_patterns_in_held_out_runs(spark, tmp_path):
    export_dir = write_export(tmp_path, track_records=generate_synthetic_records())
    scores = values(
        predict_track_change(spark, export_dir), "changed", "change_probability"
    )
    assert max(prob for changed, prob in scores if not changed) < min(
        prob for changed, prob in scores if changed
    )

    sse_exprs = (
        f"sum(pow({name}_popularity - popularity, 2))"
        for name in ("predicted", "previous")
    )
    ((forecast_sse, baseline_sse),) = values(
        predict_album_popularity(spark, export_dir), *sse_exprs
    )
    assert forecast_sse < 0.6 * baseline_sse


def test_album_types_are_inferred_without_label_leakage(spark, tmp_path):
    labeled_df = infer_album_type(
        spark,
        write_export(tmp_path / "typed", track_records=generate_synthetic_records()),
    )
    mislabeled_df = infer_album_type(
        spark,
        write_export(
            tmp_path / "mistyped", track_records=generate_synthetic_records("single")
        ),
    )
    assert set(values(labeled_df, "known_type", "predicted_type")) == {
        (name, name) for name in ALBUM_TYPES
    }
    assert values(mislabeled_df, "album_id", "predicted_type") == values(
        labeled_df, "album_id", "predicted_type"
    )


# The smaller sample has a lower AUC threshold: four fetches of one album make up a fifth of its scored rows.
@pytest.mark.parametrize("scale, least_area", [("sf0.01", 0.6), ("sf0.1", 0.75)])
def test_track_change_roc_auc_exceeds_threshold(spark, sample_dir, scale, least_area):
    scored_pdf = predict_track_change(
        spark, str(Path(sample_dir).with_name(scale))
    ).toPandas()
    num_changed = int(scored_pdf.changed.sum())
    u_statistic = (
        scored_pdf.change_probability.rank()[scored_pdf.changed].sum()
        - num_changed * (num_changed + 1) / 2
    )
    assert u_statistic / num_changed / (len(scored_pdf) - num_changed) > least_area


def test_popularity_forecast_beats_previous_value_baseline(spark, sample_dir):
    rmse_exprs = (
        f"sqrt(avg(pow({name}_popularity - popularity, 2)))"
        for name in ("predicted", "previous")
    )
    ((forecast_rmse, baseline_rmse),) = values(
        predict_album_popularity(spark, sample_dir), *rmse_exprs
    )
    assert forecast_rmse < 0.95 * baseline_rmse


def test_held_out_album_type_accuracy_meets_threshold(spark, sample_dir):
    ((accuracy,),) = values(
        infer_album_type(spark, sample_dir), "avg(int(known_type = predicted_type))"
    )
    assert accuracy >= 0.85


@pytest.mark.parametrize("model", [predict_track_change, predict_album_popularity])
def test_forecasts_are_independent_of_scored_run_values_and_row_order(
    spark, awkward_dir, tmp_path, model
):
    rows = generate_edge_case_tables(seed=1)["track_records"]
    for row in rows:
        if row["run_at"] == TIMESTAMPS[-1] and row["popularity"] is not None:
            row["popularity"] = 77
    original_df = model(spark, awkward_dir)
    modified_df = model(spark, write_export(tmp_path, track_records=rows[::-1]))
    forecast_columns = [*original_df.columns[:2], original_df.columns[-1]]
    assert values(original_df) != values(modified_df)
    assert values(original_df, *forecast_columns) == values(
        modified_df, *forecast_columns
    )


def test_segmentation_recovers_synthetic_curve_shapes(spark, tmp_path):
    shapes = {
        "quick_fade": [10, 8, 4, 2, 2, 2, 2],
        "slow_fade": [10, 10, 10, 10, 10, 6, 4],
        "slow_riser": [2, 2, 2, 4, 6, 10, 10],
        "quick_riser": [2, 10, 10, 10, 10, 10, 10],
        "steady": [10] * 7,
        "too_few_sightings": [10],
    }
    rows = [
        {
            "album_id": f"{name} {scale}",
            "album_release_date": date(2024, 1, 1),
            EFFECTIVE_START: day(1) + timedelta(age),
            "popularity": popularity * scale + age * scale % 2,
        }
        for name, curve in shapes.items()
        for scale in (3, 4, 5, 9)
        for age, popularity in zip(CURVE_DAYS, curve)
    ]
    segments_df = popularity_curve_segments(
        spark, write_export(tmp_path, track_dim=rows), segments=5
    )
    actual = values(segments_df, "split(album_id, ' ')[0]", "segment")
    assert actual == sorted((name, name) for name in shapes for _ in range(4))


def test_recent_album_is_segmented_on_its_partial_curve(spark, tmp_path):
    curves = {
        "riser": [50, 50, 50, 70, 90, 100, 100],
        "fader": [100, 80, 60, 30, 10, 10, 10],
        "steady": [100] * 7,
    }
    curves |= {"young": [100, 80], "new": [100]}
    as_of = day(1) + timedelta(CURVE_DAYS[-1])
    release_dates = {
        name: as_of - timedelta(CURVE_DAYS[len(curve) - 1])
        for name, curve in curves.items()
    }
    rows = [
        {
            "album_id": name,
            "album_release_date": release.date(),
            EFFECTIVE_START: release + timedelta(age),
            "popularity": popularity,
        }
        for name, release in release_dates.items()
        for age, popularity in zip(CURVE_DAYS, curves[name])
    ]
    segments_df = popularity_curve_segments(
        spark, write_export(tmp_path, track_dim=rows), segments=3
    )
    actual = {row.album_id: (row.segment, row.curve) for row in segments_df.collect()}
    assert actual["young"] == ("quick_fade", [1.0, 0.8])
    assert actual["new"] == ("too_few_sightings", [1.0])


def get_album_segments(spark, export_dir, curves, num_segments):
    """Return each album's segment number and name, with release dates set so that all curves end on the same day."""
    as_of = day(1) + timedelta(CURVE_DAYS[-1])
    release_dates = {
        name: as_of - timedelta(CURVE_DAYS[len(curve) - 1])
        for name, curve in curves.items()
    }
    rows = [
        {
            "album_id": name,
            "album_release_date": release.date(),
            EFFECTIVE_START: release + timedelta(age),
            "popularity": popularity,
        }
        for name, release in release_dates.items()
        for age, popularity in zip(CURVE_DAYS, curves[name])
    ]
    segments_df = popularity_curve_segments(
        spark, write_export(export_dir, track_dim=rows), num_segments
    )
    return {
        row.album_id: (row.segment_no, row.segment) for row in segments_df.collect()
    }


def test_adding_one_older_album_does_not_change_other_segments(spark, tmp_path):
    shapes = {
        "quick_fade": [100, 80, 40, 20, 20, 20],
        "slow_riser": [20, 20, 20, 40, 60, 100],
        "steady": [100] * 6,
    }
    curves = {f"{name} {i}": curve for name, curve in shapes.items() for i in range(12)}
    before = get_album_segments(spark, tmp_path / "before", curves, 3)
    after = get_album_segments(
        spark, tmp_path / "after", curves | {"older": [100] * 6 + [20]}, 3
    )
    assert all(album_id.split()[0] == name for album_id, (_, name) in before.items())
    assert after == before | {"older": before["steady 0"]}


def test_shape_unique_to_recent_albums_gets_its_own_segment(spark, tmp_path):
    curves = {
        "steady": [100] * 7,
        "quick_fade": [100, 60, 20],
        "quick_riser": [20, 100],
    }
    actual = get_album_segments(spark, tmp_path, curves, 3)
    assert {album_id: name for album_id, (_, name) in actual.items()} == {
        name: name for name in curves
    }


def test_single_curve_shape_produces_one_segment(spark, tmp_path):
    album = {"album_id": "a1", "album_release_date": date(2024, 1, 1), "popularity": 0}
    export_dir = write_export(
        tmp_path,
        track_dim=[
            {**album, EFFECTIVE_START: day(1)},
            {**album, EFFECTIVE_START: day(20)},
        ],
    )
    assert values(
        popularity_curve_segments(spark, export_dir), "segment_no", "segment"
    ) == [(1, "steady")]


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir", "empty_dir"])
def test_every_album_with_post_release_popularity_has_one_segment(spark, request, data):
    data_dir = request.getfixturevalue(data)
    segments_df = popularity_curve_segments(spark, data_dir).where(
        "segment IS NOT NULL AND array_max(curve) = 1"
    )
    albums_sql = f"""SELECT DISTINCT album_id FROM track_dim
        WHERE album_id IS NOT NULL AND popularity >= 0 AND {EFFECTIVE_START} >= album_release_date"""
    assert_matches_sql(segments_df.select("album_id"), albums_sql, data_dir)
