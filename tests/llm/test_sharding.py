"""Test shard assignment against a single-machine cumulative sum, using synthetic text."""

import random
from collections import Counter

import pytest

from tests.llm.corpus import (
    DOCS_SCHEMA,
    assert_no_python_udfs,
    create_partitioned_df,
    add_conflicting_columns,
)
from trackledger.llm.sharding import shard_by_bytes

pytestmark = pytest.mark.usefixtures("jvm_only")


def compute_expected_assignments(sizes, num_shards):
    offset, rows_per_shard = 0, Counter()
    for size in sizes:
        shard = (2 * offset + size) * num_shards // (2 * sum(sizes))
        yield size, shard, rows_per_shard[shard]
        offset += size
        rows_per_shard[shard] += 1


def test_shards_are_contiguous_and_balanced_with_consecutive_slots(spark):
    rng = random.Random(0)
    rows = [(3 * i - 500, "é" * int(rng.expovariate(0.02))) for i in range(1500)]
    sharded_df = shard_by_bytes(
        create_partitioned_df(spark, rng.sample(rows, len(rows))), 40
    )
    sizes = [len(text.encode()) + 16 for _, text in rows]
    actual = [tuple(row[2:]) for row in sharded_df.orderBy("doc_id").collect()]
    assert actual == list(compute_expected_assignments(sizes, 40))
    for shard in range(40):
        assert abs(
            sum(size for size, assigned_shard, _ in actual if assigned_shard == shard)
            - sum(sizes) / 40
        ) <= max(sizes)
    assert_no_python_udfs(sharded_df)


def test_assigns_shards_to_null_duplicate_and_oversized_rows(spark):
    rows = [
        (None, "a"),
        (1, None),
        (1, ""),
        (2, "same"),
        (2, "same"),
        (2, "same"),
        (3, "x" * 100_000),
        (4, "z"),
    ]
    sharded_df = shard_by_bytes(
        add_conflicting_columns(create_partitioned_df(spark, rows), "key", "SIZE"), 4
    )
    assert sharded_df.columns == [
        "doc_id",
        "text",
        "key",
        "row",
        "a.b c",
        "size",
        "shard",
        "slot",
    ]
    actual = sharded_df.orderBy("shard", "slot").collect()
    assert [row.doc_id for row in actual] == [doc_id for doc_id, _ in rows]
    assert [tuple(row[-3:]) for row in actual] == list(
        compute_expected_assignments([len(text or "") + 16 for _, text in rows], 4)
    )


def test_empty_input_returns_no_rows(spark):
    assert shard_by_bytes(spark.createDataFrame([], DOCS_SCHEMA), 3).collect() == []
