"""Test bucket collision detection against a brute-force grouping of all buckets."""

import random
from collections import defaultdict

import pytest

from tests.llm.corpus import create_partitioned_df
from trackledger.llm import buckets
from trackledger.llm.frames import Workspace


def groups(assignments):
    lines_by_bucket = defaultdict(list)
    for line, bucket in sorted(assignments):
        lines_by_bucket[bucket].append(line)
    return sorted(lines_by_bucket.values())


def get_shared_bucket_groups(spark, assignments):
    with Workspace(spark) as workspace:
        assignments_df = create_partitioned_df(
            spark, assignments, "line bigint, bucket bigint"
        )
        return groups(
            buckets.find_bucket_collisions(
                assignments_df, max(assignments)[0], len(assignments), workspace
            ).collect()
        )


@pytest.mark.parametrize("first_line", [0, 2**36])
def test_returns_exactly_the_buckets_with_multiple_lines(spark, first_line):
    rng = random.Random(3)
    bucket_ids = [-(2**63), -1, 0, 2**63 - 1] * 20 + [
        rng.randrange(-(2**63), 2**63) for _ in range(3000)
    ]
    assignments = [
        (first_line + line, bucket)
        for line in range(1025)
        for bucket in set(rng.sample(bucket_ids, 3))
    ]
    assert get_shared_bucket_groups(spark, assignments) == [
        lines for lines in groups(assignments) if len(lines) > 1
    ]


def test_single_line_has_no_collisions(spark):
    assert get_shared_bucket_groups(spark, [(0, 5), (0, 6)]) == []


def test_hot_bucket_keeps_all_lines_and_skips_neighbour_lookup(spark, monkeypatch):
    input_counts = []
    original_with_neighbours = buckets._with_neighbours

    def with_neighbours_spy(assignments_df, *args):
        input_counts.append(assignments_df.count())
        return original_with_neighbours(assignments_df, *args)

    monkeypatch.setattr(buckets, "_with_neighbours", with_neighbours_spy)
    assignments = [(line, 7) for line in range(8000)] + [(1, 8), (2, 8), (3, 9)]
    assert get_shared_bucket_groups(spark, assignments) == [
        list(range(8000)),
        [1, 2],
    ] and input_counts == [3]
