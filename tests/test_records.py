"""Tests for record parsing: casts, arrays, row hashes and validation errors. The malformed JSON is synthetic."""

import hashlib
import json
import random
from datetime import date

from tests.support import day, create_df, payload, record
from trackledger.functions.json_values import is_json, with_json_variant
from trackledger.model import ATTRIBUTE_NAMES, Attribute
from trackledger.operators.records import flatten_payloads, flatten_records
from trackledger.tables import TRACK_RECORDS, TRACKS_STAGING


def create_staging_df(spark, payloads):
    return create_df(
        spark, TRACKS_STAGING, [{"raw_track_data": text} for text in payloads]
    )


def flatten(spark, payloads, **options):
    rows_by_payload = {
        row.raw_track_data: row
        for row in flatten_payloads(
            create_staging_df(spark, payloads), **options
        ).collect()
    }
    return [rows_by_payload[text] for text in payloads]


def album(release_date):
    return {"id": "a1", "release_date": release_date}


def test_values_are_cast_to_attribute_type(spark):
    bad_cast = object()
    cases = [
        ("duration_ms", "duration_ms", '"12"', 12),
        ("duration_ms", "duration_ms", "-2147483648", -(2**31)),
        ("duration_ms", "duration_ms", "null", None),
        *(
            ("duration_ms", "duration_ms", text, bad_cast)
            for text in ("1.5", "1.0", "1e3", "2147483648", '""', "true")
        ),
        ("explicit", "is_explicit", '"true"', True),
        *(
            ("explicit", "is_explicit", text, bad_cast)
            for text in ("1", '"TRUE"', '"yes"')
        ),
        ("name", "track_name", "1999", "1999"),
        ("name", "track_name", "123456789012345678901234", "123456789012345678901234"),
        ("name", "track_name", "false", "false"),
        ("name", "track_name", '"1.5"', "1.5"),
        ("name", "track_name", '"[live]"', "[live]"),
        ("name", "track_name", '"Infinity"', "Infinity"),
        ("name", "track_name", '" a\\n\\u00e9 "', " a\né "),
        *(
            ("name", "track_name", text, bad_cast)
            for text in ("1.5", "1e999", "[]", '{"a": 1}')
        ),
    ]
    # A number in place of an artist object forces the slower of the two parsing paths.
    for suffix in ("", ', "artists": [3]'):
        rows = flatten(
            spark,
            [
                f'{{"id": "t", "{field}": {text}{suffix}}}'
                for field, _, text, _ in cases
            ],
        )
        for row, (_, attribute, text, expected_value) in zip(rows, cases):
            expected = (
                (None, ("bad_cast", attribute))
                if expected_value is bad_cast
                else (expected_value, None)
            )
            assert (row[attribute], row.fault) == expected, text


def test_release_dates_parse_to_first_day_of_period(spark):
    valid = {
        "2020": date(2020, 1, 1),
        "2020-05": date(2020, 5, 1),
        "2024-02-29": date(2024, 2, 29),
        "0001": date.min,
    }
    invalid = [
        "2023-02-29",
        "0000",
        "2020-5",
        "2020-05-01 ",
        "2020-05-01T00",
        "20200",
        "2020\n",
        "",
    ]
    rows = flatten(spark, [payload(album=album(text)) for text in [*valid, *invalid]])
    assert [row.album_release_date for row in rows] == [
        *valid.values(),
        *[None] * len(invalid),
    ]
    assert [row.fault for row in rows] == [None] * len(valid) + [
        ("bad_cast", "album_release_date")
    ] * len(invalid)


def test_artist_arrays_take_first_three_and_drop_nulls_independently(spark):
    artists = [{"id": "r1"}, 7, {"id": None, "name": "C"}, {"id": "r4", "name": "D"}]
    non_array, mixed = flatten(
        spark, [payload(artists={"items": artists}), payload(artists=artists)]
    )
    assert (
        non_array.primary_artist_id,
        non_array.all_artist_ids,
        non_array.all_artist_names,
        non_array.fault,
    ) == (None, [], [], None)
    assert (
        mixed.primary_artist_id,
        mixed.all_artist_ids,
        mixed.all_artist_names,
        mixed.fault,
    ) == ("r1", ["r1"], ["C"], None)
    (with_higher_limit,) = flatten(spark, [payload(artists=artists)], listed_artists=5)
    assert with_higher_limit.all_artist_ids == ["r1", "r4"]


def test_row_hash_covers_tracked_attributes_and_preserves_null_positions(spark):
    payloads = [
        payload(),
        payload(name=None),
        payload(name=""),
        payload(name=None, preview_url="One"),
        "[]",
    ]
    baseline, null_name, empty_name, shifted, all_null = (
        row.row_hash for row in flatten(spark, payloads)
    )
    assert baseline == hashlib.md5(b"One||1000||false||5||||a1||r1").hexdigest()
    assert null_name == empty_name != shifted
    assert all_null == hashlib.md5(b"||" * 6).hexdigest()


def test_fault_reports_first_failed_check_and_first_failing_attribute(spark):
    expected_faults = {
        payload(None, popularity="high"): ("missing_id", "track_id"),
        json.dumps({"ID": "t1"}): ("missing_id", "track_id"),
        f"[{payload()}]": ("missing_id", "track_id"),
        payload("x" * 33, popularity="high", album=album("soon")): (
            "bad_cast",
            "popularity",
        ),
        payload(artists=[{"id": "r1"}, {"id": []}]): ("bad_cast", "all_artist_ids"),
        payload(name="n" * 256, preview_url="u" * 1025): ("too_long", "track_name"),
        payload("", name="😀" * 255, disc_number="first"): None,
    }
    rows = flatten(
        spark,
        list(expected_faults),
        extra=[Attribute("disc_number", "int", "disc_number")],
    )
    assert [row.fault for row in rows] == list(expected_faults.values())


def test_typed_records_and_json_payloads_flatten_identically(spark):
    records = [
        record(),
        record(None),
        record("t2", album=None, artists=None),
        record(
            "t3", album=album("2024-13"), artists=[None, {"id": "r2", "name": None}]
        ),
        record("t4", name="n" * 256),
    ]
    typed_df = create_df(
        spark,
        TRACK_RECORDS,
        [{"record_no": n, "run_at": day(1), **r} for n, r in enumerate(records)],
    )
    columns = [*ATTRIBUTE_NAMES, "row_hash", "fault"]
    assert [
        [row[name] for name in columns]
        for row in flatten_records(typed_df).orderBy("record_no").collect()
    ] == [
        [row[name] for name in columns]
        for row in flatten(spark, list(map(json.dumps, records)))
    ]


def test_json_validation_matches_python_parser_on_fuzzed_payloads(spark):
    rng = random.Random(0)
    valid = payload(name='a "b" \\ é', markets=[1.5, None, {"x": "y"}])
    payloads = {
        "1 2",
        "1,2",
        "1],[2",
        '{"id":"a","id":"b"}',
        '{}],"row":[{},{"id":"t"}',
        valid + valid,
        f" {valid}\r",
    }
    for _ in range(1500):
        pos = rng.randrange(len(valid) + 1)
        payloads.add(
            valid[:pos]
            + rng.choice(["", *"{}[],:'\"\\ \t0e-x"])
            + valid[pos + rng.randrange(2) :]
        )
    expected = {}
    for text in payloads:
        try:
            value = json.loads(text)
            expected[text] = (
                True,
                True,
                value.get("id") if isinstance(value, dict) else None,
            )
        except ValueError:
            expected[text] = (False, False, None)

    parsed_df = with_json_variant(
        flatten_payloads(create_staging_df(spark, payloads)), "raw_track_data"
    )
    result_df = parsed_df.select(
        "raw_track_data",
        is_json("raw_track_data"),
        parsed_df.document.isNotNull(),
        "track_id",
    )
    assert {text: tuple(actual) for text, *actual in result_df.collect()} == expected
