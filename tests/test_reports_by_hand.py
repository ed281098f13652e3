"""Tests for reports on small synthetic inputs with hand-computed results. Each case covers a boundary or a tie."""

import json
from datetime import date

import pytest

from tests.support import day, payload, record, values, write_export
from trackledger.model import END, CURRENT_FLAG, EFFECTIVE_START
from trackledger.plans import (
    audits,
    catalog,
    fetch_reports,
    history_reports,
    landing_reports,
    recordings,
)

SECONDS_PER_DAY = 86400.0


def row(track_id, start, end=None, **columns):
    return {
        "track_id": track_id,
        EFFECTIVE_START: start,
        END: end,
        CURRENT_FLAG: end is None,
        "row_hash": "h",
        **columns,
    }


def response(day_no, body, album_id=None, http_status=200):
    return {
        "run_at": day(day_no),
        "album_id": album_id,
        "http_status": http_status,
        "body": json.dumps(body),
    }


def make_release_page(day_no, *album_ids, **release_dates):
    items = [
        {"id": album_id, "release_date": release_dates.get(album_id)}
        for album_id in (*album_ids, *release_dates)
    ]
    return response(day_no, {"albums": {"items": items}})


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a report on the given tables, assigning row IDs from 1 in input order."""

    def run_report(query, **tables):
        tables_with_ids = {
            name: [
                dict.fromkeys(("track_sk", "record_no", "response_id"), n) | fields
                for n, fields in enumerate(rows, 1)
            ]
            for name, rows in tables.items()
        }
        return values(query(spark, write_export(tmp_path, **tables_with_ids)))

    return run_report


def test_point_in_time_lookup_uses_half_open_intervals_and_latest_overlapping_version(
    run,
):
    versions = [
        row("t", day(2), day(8)),
        row("t", day(3), day(5)),
        row("t", day(3), day(4)),
        row("t", day(9)),
    ]
    fetches = [
        ("t", 1),
        ("t", 2),
        ("t", 3),
        ("t", 4),
        ("t", 5),
        ("t", 8),
        ("T", 3),
        (None, 3),
    ]
    records = [
        {"run_at": day(day_no), **record(track_id)} for track_id, day_no in fetches
    ]
    actual = run(
        catalog.point_in_time_lookup, track_dim=versions, track_records=records
    )
    assert [(actual_row[3], actual_row[6]) for actual_row in actual] == [
        (None, "too_early"),
        *((track_sk, "matched") for track_sk in (1, 3, 2, 1)),
        *((None, status) for status in ("gap", "unknown_track", "no_id")),
    ]


def test_recordings_cluster_transitively_by_duration_tolerance_and_preview_url(run):
    tracks = [
        ("a", " Song", 0, None),
        ("b", "SONG ", 2000, ""),
        ("c", "song", 4000, "u"),
        ("d", "song", 6001, ""),
    ]
    versions = [
        row(
            track_id,
            day(1),
            track_name=name,
            duration_ms=duration,
            preview_url=url,
            primary_artist_id="r",
        )
        for track_id, name, duration, url in [*tracks, ("Z", "other", None, "u")]
    ]
    expected = [
        ("Z", "Z", 4),
        ("a", "Z", 4),
        ("b", "Z", 4),
        ("c", "Z", 4),
        ("d", "d", 1),
    ]
    assert run(recordings.same_recording_clusters, track_dim=versions) == expected


def test_snapshot_diff_distinguishes_null_from_empty_and_ignores_reverted_changes(run):
    april, may, june = day(1, 4), day(1, 5), day(1, 6)
    versions = [row("added", june), row("removed", april, june)]
    versions += [
        row("changed", april, may),
        row("changed", may, track_name="", all_artist_ids=[]),
    ]
    versions += [
        row("undone", april, may),
        row("undone", may, june, popularity=1),
        row("undone", june),
    ]
    assert run(history_reports.snapshot_diff, track_dim=versions) == [
        ("added", "added", None, 1, None),
        ("changed", "changed", 3, 4, "track_name,all_artist_ids"),
        ("removed", "removed", 2, None, None),
    ]


def test_change_log_breaks_start_ties_by_surrogate_key_and_skips_untracked_attributes(
    run,
):
    versions = [
        row("t", day(2), popularity=1),
        row("t", day(2), is_explicit=False),
        row("t", day(1), album_name="x"),
    ]
    assert run(history_reports.attribute_change_log, track_dim=versions) == [
        (1, "popularity", "t", day(2), None, "1"),
        (2, "is_explicit", "t", day(2), None, "false"),
        (2, "popularity", "t", day(2), "1", None),
    ]


def test_daily_activity_counts_each_track_once_with_exclusive_midnight_end(run):
    versions = [
        row("a", day(1), day(3)),
        row("a", day(1), day(2)),
        row("b", day(4), day(4)),
    ]
    actual = run(history_reports.daily_version_activity, track_dim=versions)
    assert [counts for _, *counts in actual] == [
        [2, 0, 1, 1],
        [0, 1, 0, 1],
        [0, 1, 0, 0],
        [1, 1, 1, 0],
    ]


def test_snapshots_attribute_track_to_its_artist_as_of_month_end(run):
    versions = [
        row(
            "a",
            day(5),
            day(1, 2),
            primary_artist_id="r",
            album_id="x",
            duration_ms=10,
            popularity=1,
        ),
        row("a", day(1, 2), duration_ms=20),
        row("b", day(31), primary_artist_id="r", album_id="x", popularity=4),
    ]
    assert run(history_reports.month_end_artist_snapshots, track_dim=versions) == [
        (date(2024, 1, 1), "r", 2, 1, 10, 2.5),
        (date(2024, 2, 1), "r", 1, 1, None, 4.0),
        (date(2024, 2, 1), None, 1, 0, 20, None),
    ]


def test_popularity_is_time_weighted_until_next_version_or_cutoff(run):
    june_values = [(26, 30), (27, 99), (27, 10), (29, None), (30, 30)]
    versions = [row("t", day(n, 6), popularity=value) for n, value in june_values] + [
        row("t", day(1, 7), popularity=99)
    ]
    assert run(history_reports.time_weighted_popularity, track_dim=versions) == [
        ("t", 4 * SECONDS_PER_DAY, 20.0, 30, day(26, 6))
    ]


def test_revert_references_latest_prior_version_with_same_hash(run):
    versions = [
        row("t", day(day_no), row_hash=row_hash)
        for day_no, row_hash in enumerate("AABCAB", 1)
    ]
    expected = [(5, "t", 2, 2, day(3), day(5)), (6, "t", 3, 2, day(4), day(6))]
    assert run(history_reports.reverted_changes, track_dim=versions) == expected


def test_versions_split_at_artist_renames_and_adjacent_intervals_do_not_join(run):
    names = [(2, "Old"), (4, "Slip"), (4, "New"), (5, "New")]
    records = [
        {"run_at": day(day_no), **record(artists=[{"id": "r", "name": name}])}
        for day_no, name in names
    ]
    versions = [
        row("t", *interval, primary_artist_id="r")
        for interval in ((day(1), day(2)), (day(1), day(4)), (day(3),))
    ]
    assert run(
        history_reports.track_versions_by_artist_period,
        track_dim=versions,
        track_records=records,
    ) == [
        (2, day(2), day(4), "t", "r", "Old"),
        (3, day(3), day(4), "t", "r", "Old"),
        (3, day(4), None, "t", "r", "New"),
    ]


RESPONSES = {
    "release_pages": [
        make_release_page(1, "a", "a", "b"),
        response(2, "busy"),
        make_release_page(3, "a"),
        make_release_page(4),
        make_release_page(5, "a"),
    ],
    "album_details": [
        response(1, {}, "a"),
        response(1, [], "b"),
        response(3, {}, "a"),
        response(3, {}, "b"),
    ],
    "album_track_pages": [
        response(1, {"items": [{}]}, "a"),
        response(1, {"items": [{}, None, {}]}, "a"),
        response(1, {"items": []}, "a", http_status=429),
        response(3, {"items": [{}]}, "a"),
        response(3, {"items": [{}]}, "b"),
    ],
}


def test_run_outcomes_count_only_latest_valid_page_of_listed_albums(run):
    assert run(fetch_reports.run_outcome_report, **RESPONSES) == [
        (day(1), 2, 1, 2, "incomplete"),
        (day(2), 0, 0, 0, "failed"),
        (day(3), 1, 1, 1, "complete"),
        (day(4), 0, 0, 0, "empty"),
        (day(5), 1, 0, 0, "incomplete"),
    ]


def test_fetch_gap_is_recovered_by_later_run_even_if_album_is_unlisted(run):
    expected = [
        (day(1), "b", "unusable", "absent", day(3)),
        (day(5), "a", "absent", "absent", None),
    ]
    assert run(fetch_reports.album_fetch_gaps, **RESPONSES) == expected


def test_listing_streak_is_broken_by_empty_run_but_not_failed_run(run):
    assert run(fetch_reports.album_listing_streaks, **RESPONSES) == [
        ("a", 1, day(1), day(3), 2, False),
        ("a", 2, day(5), day(5), 1, True),
        ("b", 1, day(1), day(1), 1, False),
    ]


def test_newest_albums_break_ties_by_id_and_sort_invalid_dates_last(run):
    pages = [
        make_release_page(
            1, b="2024", a="2024-01", C="2024-01-01", d="2024-02-30", e="2020", f=None
        ),
        make_release_page(1, e="2025"),
    ]
    actual = run(fetch_reports.newest_albums_per_run, release_pages=pages)
    assert [album_id for _, _, album_id, _ in actual] == ["e", "C", "a", "b", "d"]


def test_track_list_is_truncated_when_latest_page_has_fewer_items_than_total(run):
    pages = [
        response(2, {"items": [{}, None], "total": "3", "next": "n"}, "short"),
        response(1, {"items": [], "total": 0}, "short"),
        response(1, {"items": [{}], "total": 1}, "whole"),
    ]
    assert run(fetch_reports.truncated_track_lists, album_track_pages=pages) == [
        ("short", day(2), 2, 3, 1, "n")
    ]


def test_track_is_dropped_only_when_missing_from_complete_page_after_effective_start(
    run,
):
    pages = [
        response(2, {"items": [{"id": "kept"}], "total": 1}, "a"),
        response(3, {"items": [], "total": 5}, "a"),
    ]
    versions = [
        row(track_id, day(day_no), album_id="a")
        for track_id, day_no in (("kept", 1), ("KEPT", 1), ("new", 2))
    ]
    actual = run(
        fetch_reports.tracks_dropped_from_albums,
        album_track_pages=pages,
        track_dim=versions,
    )
    assert actual == [("KEPT", 2, None, "a", day(2))]


def lines(file_path, day_no, *texts):
    return [
        {"file_path": file_path, "landed_at": day(day_no), "line_text": text}
        for text in texts
    ]


def test_backlog_is_classified_per_load_excluding_skipped_files(run):
    landed = lines("a", 2, *map(payload, ["new", "orphan", "known"])) + lines(
        "b", 3, payload("new"), payload("known")
    )
    landed += lines("c", 4, "{", payload())
    versions = [row("orphan", day(1), day(2)), row("known", day(2))]
    actual = run(
        landing_reports.backlog_change_counts, landed_lines=landed, track_dim=versions
    )
    assert actual == [(day(2), 1, 1, 0, 0, 1), (day(3), 0, 0, 1, 1, 0)]


def test_staging_reconciliation_ignores_row_order_but_compares_duplicate_counts(run):
    loads = {"same": ["2", "1"], "other": ["1", "1", "2"], "gone": ["1"]}
    staged = [
        {"file_path": name, "loaded_at": day(1), "raw_track_data": raw}
        for name in loads
        for raw in loads[name]
    ]
    landed = lines("same", 1, "1", " ", "2") + lines("other", 1, "1", "2", "2")
    assert run(
        landing_reports.reconcile_staging_with_landing,
        tracks_staging=staged,
        landed_lines=landed,
    ) == [
        ("gone", day(1), 1, None, "gone"),
        ("other", day(1), 3, 3, "differs"),
        ("same", day(1), 2, 2, "matches"),
    ]


def test_album_conflicts_count_null_as_distinct_and_use_latest_current_track(run):
    versions = [
        row(track_id, day(2), album_id="a", album_name=name)
        for track_id, name in zip("tuv", ["X", "X", None])
    ]
    versions.append(row("closed", day(3), day(4), album_id="a", popularity=9))
    assert run(audits.album_attribute_conflicts, track_dim=versions) == [
        ("a", "album_name", 2, None, 2)
    ]
