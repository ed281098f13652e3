"""Tests for landing files and loading them into staging. The malformed lines are synthetic."""

import json
import os
from datetime import UTC, datetime

import pytest

from tests.support import day, create_df, payload, record, values
from trackledger.plans.extraction import land_records
from trackledger.plans.landing_reports import file_load_report
from trackledger.plans.loading import clear_consumed, load_files
from trackledger.sources.landing import LandingFolder
from trackledger.tables import LANDED_LINES, LOAD_LOG, TRACK_RECORDS, TRACKS_STAGING


def test_land_records_preserves_nulls_and_overwrites_only_same_run_timestamp(
    spark, landing, tmp_path
):
    def read_landed_records(timestamp):
        parts = (tmp_path / f"landing/raw/tracks/tracks_{timestamp}.jsonl").glob(
            "part-*"
        )
        return [
            json.loads(line) for part in parts for line in part.read_text().splitlines()
        ]

    edge_case = record(
        "t1", name='a "b"\r\n😀', album=None, artists=[None, {"id": None, "name": "R"}]
    )
    runs = [
        {"run_at": datetime(2024, 7, 1, 7, 0, 9, 500), **edge_case},
        {"run_at": day(2, 7), **record("t2")},
    ]
    land_records(landing, create_df(spark, TRACK_RECORDS, runs))
    land_records(
        landing,
        create_df(spark, TRACK_RECORDS, [{"run_at": day(2, 7), **record("t3")}]),
    )
    assert read_landed_records("20240701_070009") == [edge_case]
    assert read_landed_records("20240702_000000") == [record("t3")]
    assert len(landing.files()) == 2


def test_external_plain_files_use_modification_time_as_landed_at(spark, tmp_path):
    external_file = tmp_path / "a b+é%20[1]/raw/tracks/x+y z.jsonl"
    external_file.parent.mkdir(parents=True)
    external_file.write_bytes(b"1\r\n\n2")
    os.utime(external_file, (0, day(3).replace(tzinfo=UTC).timestamp()))
    landing = LandingFolder(spark, str(external_file.parents[2]))
    lines = values(landing.read(landing.files()))
    assert lines == [
        ("raw/tracks/x+y z.jsonl", day(3), text) for text in ("", "1\r", "2")
    ]


def test_file_names_with_special_characters_round_trip(spark, landing):
    names = [
        "raw/a.jsonl#2",
        "raw/A.JSONL ",
        "raw/b|c?*.jsonl",
        "times/07:00.jsonl",
        "d=1/%41+{é}",
    ]
    landing.write(
        create_df(
            spark,
            LANDED_LINES,
            [{"file_path": n, "line_text": n, "landed_at": day(1)} for n in names],
        )
    )
    assert landing.files() == sorted(names)
    assert values(landing.read(landing.files())) == [
        (name, day(1), name) for name in sorted(names)
    ]


@pytest.mark.parametrize(
    "file_path",
    ["../out.jsonl", "/raw/a.jsonl", "raw/_hidden.jsonl", "raw/part-1.jsonl", "a:*"],
)
def test_write_rejects_paths_that_readers_cannot_discover(spark, landing, file_path):
    with pytest.raises(ValueError, match="not a valid name"):
        landing.write(
            create_df(
                spark,
                LANDED_LINES,
                [{"file_path": file_path, "line_text": "1", "landed_at": day(1)}],
            )
        )
    assert landing.files() == []


def test_file_is_written_to_one_directory_with_latest_landed_at(spark, landing):
    rows = [
        {
            "file_path": "a.jsonl",
            "line_text": "1",
            "landed_at": day(1).replace(microsecond=n),
        }
        for n in range(400)
    ]
    landing.write(create_df(spark, LANDED_LINES, rows))
    lines_df = landing.read(landing.files())
    assert len(lines_df.inputFiles()) == 1
    assert values(lines_df.groupBy("landed_at").count()) == [
        (rows[-1]["landed_at"], 400)
    ]
