"""Tests that compare approximate aggregations with exact results."""

from collections import Counter

import pytest

from tests.support import day, run_sql, write_export
from trackledger.model import END, EFFECTIVE_START
from trackledger.plans.feed_reports import approx_distinct_feed_counts, approx_hot_keys
from trackledger.plans.history_reports import approx_version_lifetime_quantiles


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Data whose cardinality far exceeds sketch capacity, with key frequencies above and below the hot-key thresholds."""
    ids = (
        ["third"] * 20000
        + ["hot"] * 600
        + ["warm"] * 299
        + [None] * 900
        + [f"t{n}" for n in range(38201)]
    )
    records = [
        {
            "record_no": n,
            "run_at": day(1 + n % 2, month=1 + n % 3),
            "id": ids[n * 7919 % len(ids)],
            "album": {"id": ""},
        }
        for n in range(len(ids))
    ]
    versions = [
        {
            EFFECTIVE_START: day(1),
            END: day(1) + (day(2) - day(1)) * (n % 9973) ** 2 / 86400,
        }
        for n in range(60000)
    ]
    return write_export(
        tmp_path_factory.mktemp("crowded"), track_records=records, track_dim=versions
    )


@pytest.fixture(params=["sample_dir", "awkward_dir", "crowded_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    sql = """
        SELECT kind, first_day::DATE, count(*), count(DISTINCT id), count(DISTINCT album.id),
            list_unique(flatten(list([a.id FOR a IN coalesce(artists, [])])))
        FROM (
            SELECT *, unnest(['day', 'month', 'all']) AS kind,
                unnest([run_at, date_trunc('month', run_at), NULL]) AS first_day
            FROM track_records
        )
        GROUP BY 1, 2"""
    exact = {row[:2]: row[2:] for row in run_sql(sql, data_dir).fetchall()}
    estimated = {
        row[:2]: row[2:]
        for row in approx_distinct_feed_counts(spark, data_dir).collect()
    }
    assert estimated.keys() == {("all", None), *exact}
    for period, (record_count, *estimates) in estimated.items():
        exact_count, *distinct_counts = exact.get(period, (0, 0, 0, 0))
        assert record_count == exact_count
        assert estimates == [
            pytest.approx(count, rel=0.05, abs=2) for count in distinct_counts
        ]


def test_hot_keys_include_all_frequent_keys_and_no_rare_keys(spark, data_dir):
    rows = run_sql(
        "SELECT id, album.id, artists[1].id FROM track_records", data_dir
    ).fetchall()
    exact = Counter(
        key
        for row in rows
        for key in zip(("track", "album", "artist"), row)
        if key[1] is not None
    )
    hot_keys = approx_hot_keys(spark, data_dir).collect()
    assert {key for key, count in exact.items() if count >= 0.01 * len(rows)} <= {
        row[:2] for row in hot_keys
    }
    assert len({row[:2] for row in hot_keys}) == len(hot_keys)
    for kind, value, approx_count, total_rows in hot_keys:
        assert total_rows == len(rows)
        assert (
            exact[kind, value]
            >= 0.005 * len(rows)
            >= abs(approx_count - exact[kind, value])
        )


def test_lifetime_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    sql = f"""SELECT album_type, list((epoch_us({END}) - epoch_us({EFFECTIVE_START})) // 1000000)
        FROM track_dim WHERE {END} > {EFFECTIVE_START} GROUP BY album_type"""
    exact = dict(run_sql(sql, data_dir).fetchall())
    actual = approx_version_lifetime_quantiles(spark, data_dir).collect()
    assert len(actual) == len(exact)
    for album_type, count, *estimates in actual:
        lifetimes = exact[album_type]
        assert count == len(lifetimes) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in lifetimes
            assert (
                sum(lifetime < estimate for lifetime in lifetimes)
                <= (quantile + 0.01) * count
            )
            assert (
                sum(lifetime <= estimate for lifetime in lifetimes)
                >= (quantile - 0.01) * count
            )
