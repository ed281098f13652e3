"""Tests for single-pass parsing of track pages and keeping shuffled rows narrow. The pages are synthetic."""

import json

from tests.support import day, payload
from trackledger.operators.responses import (
    join_album_responses,
    extract_items_as_json,
    track_lists,
    parse_valid_responses_verbatim,
)
from trackledger.tables import TRACKS_STAGING

ITEMS = [
    '{"name": "Zoë 😀 \\"\\n", "id": "a", "artists": [{"id": null}, 3], "n": 123456789012345678901234567890}',
    '{}, null, 7, true, "text", "", [{"id": "a"}]',
    '"{\\"id\\": \\"a\\"}"',
    '"\\u007B}"',
    '{"id": "a", "id": "b"}',
    '{"album": {"id": "own"}, "id": "a"}',
    '{"p\\u006fpularity" : 3}',
    '{"duration_ms": 55.0}',
    '{"gain": [ 1e999 ], "peak": 0.12345678901234567890123}',
    '{"n": 01}',
    '{"n": NaN}',
    "{'id': 'a'}",
    '{"id": "a"},',
]
BODIES = [
    *(f'{{"items": [{items}]}}' for items in ITEMS),
    *(
        f'{{"items": {items}}}'
        for items in (
            "null",
            '""',
            "3",
            '{"id": 1}',
            '[{}], "items": []',
            '1, "items": [{}]',
        )
    ),
    *(
        None,
        "",
        "[]",
        "{}",
        ' \n{"items": [{}]} ',
        '{"items": [{}]} x',
        '{"items": []}, {}',
    ),
    '{"_seal": 1, "items": [{}]}',
]


def test_track_lists_match_variant_parsing_for_every_page(spark):
    rows = [(n, status, body) for n, body in enumerate(BODIES) for status in (200, 500)]
    pages_df = spark.createDataFrame(rows, "n int, http_status int, body string")
    excluded_fields = ("album", "popularity")

    def decode_tracks(df):
        return {
            (row.n, row.http_status): [
                text and json.loads(text, parse_float=list) for text in row.tracks
            ]
            for row in df.collect()
        }

    expected = decode_tracks(
        parse_valid_responses_verbatim(pages_df).withColumn(
            "tracks", extract_items_as_json(excluded_fields)
        )
    )
    assert (
        decode_tracks(track_lists(pages_df, excluded_fields)) == expected
        and len(expected) == 18
    )


def test_regular_page_tracks_are_copied_verbatim(spark):
    def create_response_df(body):
        schema = "response_id bigint, run_at timestamp_ntz, album_id string, http_status int, body string"
        return spark.createDataFrame([(1, day(1), "a", 200, body)], schema)

    track_json = '{"name":"One","id":"t"}'
    bodies = (
        '{"albums": {"items": [{"id": "a"}]}}',
        '{"id": "a"}',
        f'{{"items": [{track_json}]}}',
    )
    assert join_album_responses(*map(create_response_df, bodies)).first().tracks == [
        track_json
    ]
