"""Test duplicate key detection against exact key counts."""

import random
from collections import Counter

from pyspark.sql import functions as F

from trackledger.llm.shared_keys import find_records_with_shared_keys


def find_shared_key_records(spark, keys, wanted=()):
    def extract_records(batch):
        return {
            name: batch[name].to_numpy(zero_copy_only=False)
            for name in batch.column_names
        }

    rows = [(i, key, i in wanted) for i, key in enumerate(keys)]
    df = spark.createDataFrame(rows, "number int, key bigint, shared boolean")
    return find_records_with_shared_keys(
        df, extract_records, {"number": "int", "key": "bigint"}, "key", len(keys)
    )


def test_keeps_flagged_records_and_duplicate_keys_across_batches(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "70"})
    rng = random.Random(3)
    keys = (
        [2**63 - 1] * 2
        + [-(2**63), 10**12]
        + [rng.randrange(-1500, 1500) for _ in range(2000)]
        + [-(2**63)]
    )
    key_counts = Counter(keys)
    expected = [(i, key) for i, key in enumerate(keys) if key_counts[key] > 1 or i == 3]
    assert (
        sorted(find_shared_key_records(spark, keys, wanted={3}).collect()) == expected
    )


def test_hot_key_is_distributed_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    partition_sizes = [
        row["count"]
        for row in find_shared_key_records(spark, [7] * 8000)
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 8000 and max(partition_sizes) < 8000 / 3


def test_empty_input_and_unique_keys_return_no_rows(spark):
    assert (
        find_shared_key_records(spark, []).collect()
        == find_shared_key_records(spark, [1, 2, 3]).collect()
        == []
    )
