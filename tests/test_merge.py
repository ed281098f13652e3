"""Tests for merge scenarios and the invariants that hold however the merge is run."""

import pytest

from tests.support import payload, record, stop, values
from trackledger.model import END, CURRENT_FLAG, EFFECTIVE_START, VERSION_NUMBER
from trackledger.plans import merging
from trackledger.plans.backfill import backfill, backfill_track_history
from trackledger.plans.merging import merge_staging, resume
from trackledger.sources.exports import read_table
from trackledger.tables import LOAD_LOG, TRACK_DIM, TRACK_RECORDS, TRACKS_STAGING

# Each track's popularity in the loads of January 1 to 4; None means the track is absent from that load.
CHANGE_SCENARIOS = {
    "steady": [1, 1, 1, 1],
    "rising": [1, 2, 3, 3],
    "back": [1, 2, 1, 3],
    "missing": [1, None, None, 2],
}


def version(track_sk, track_id, start, end, version_number):
    scd_columns = {
        EFFECTIVE_START: start,
        END: end,
        CURRENT_FLAG: end is None,
        VERSION_NUMBER: version_number,
    }
    return {
        "track_sk": track_sk,
        "track_id": track_id,
        "row_hash": "old",
        **scd_columns,
    }


def test_merge_preserves_surrogate_keys_and_continues_sequence_for_inserts(
    spark, awkward_dir, as_if_large
):
    existing = values(
        read_table(spark, awkward_dir, TRACK_DIM),
        "track_sk",
        "track_id",
        EFFECTIVE_START,
    )
    merged = values(
        merging.merge_staging_into_dimension(spark, awkward_dir),
        "track_sk",
        "track_id",
        EFFECTIVE_START,
    )
    new_keys = sorted(key for key, *_ in set(merged) - set(existing))
    assert new_keys and new_keys == list(
        range(max(existing)[0] + 1, max(existing)[0] + 1 + len(merged) - len(existing))
    )


@pytest.mark.parametrize(
    "build", [merging.create_tables_and_first_load, backfill_track_history]
)
def test_new_dimension_has_sequential_surrogate_keys_from_one(
    spark, awkward_dir, as_if_large, build
):
    keys = sorted(key for (key,) in values(build(spark, awkward_dir), "track_sk"))
    assert keys and keys == list(range(1, len(keys) + 1))
