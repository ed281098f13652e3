"""Find hash bucket collisions in a large set of (line id, bucket) assignments, referred to as ``seats``.

Most buckets contain a single line. Shuffling and grouping one row per assignment would cost more than computing
the assignments, so each is packed into one integer and shuffled in arrays, one per task and bucket partition. Task
and partition counts scale with the number of assignments, which keeps each task's arrays small at any input size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackledger.llm.frames import Workspace, configured, get_shuffle_partitions

_SEATS_PER_TASK = 1 << 20
_PARTS_PER_TASK = 8
_LINES_PER_PROBE = 256
_CROWDED_PROBES = 4


def find_bucket_collisions(
    seats: DataFrame, max_line_id: int, estimated_rows: int, workspace: Workspace
) -> DataFrame:
    """Return the (``line``, ``bucket``) rows whose bucket is not unique. Line ids range from 0 to ``max_line_id``.

    Bucket ids are not preserved. Packing truncates them to fit the line id, so two buckets may rarely be merged.

    A bucket containing several sampled lines is a hot key and is known to collide. Its rows bypass the shuffle to
    avoid partition skew. Sampling only determines which path a row takes.
    """
    sample_counts_df = (
        seats.filter(F.xxhash64("line") % _LINES_PER_PROBE == 0)
        .groupBy("bucket")
        .count()
    )
    hot_buckets_df = workspace.keep(
        sample_counts_df.filter(F.col("count") >= _CROWDED_PROBES).select("bucket")
    )
    num_tasks = max(
        estimated_rows // _SEATS_PER_TASK, get_shuffle_partitions(seats.sparkSession)
    )
    # Use an odd modulus so that the partition depends on every bit of the bucket id.
    num_partitions = _PARTS_PER_TASK * num_tasks | 1
    collisions_df = _with_neighbours(
        seats.join(hot_buckets_df, "bucket", "left_anti"),
        max_line_id.bit_length(),
        num_partitions,
    )
    # With this many tasks on both sides of the shuffle, each can build its arrays without sort-based aggregation.
    settings = {
        "spark.sql.files.minPartitionNum": num_tasks,
        "spark.sql.shuffle.partitions": num_tasks,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": num_partitions + 1,
    }
    with configured(seats.sparkSession, settings):
        return workspace.keep(
            collisions_df.unionByName(seats.join(hot_buckets_df, "bucket", "left_semi"))
        )


def _with_neighbours(seats: DataFrame, line_bits: int, parts: int) -> DataFrame:
    """Sort each bucket partition and return the assignments that share a bucket with an adjacent one."""
    packed_df = seats.selectExpr(
        f"pmod(bucket, {parts}) AS part", f"(bucket << {line_bits}) | line AS seat"
    )
    return (
        packed_df.groupBy("part")
        .agg(F.sort_array(F.collect_list("seat")).alias("seats"))
        .selectExpr("*", "posexplode(seats) AS (place, seat)")
        .filter(
            " OR ".join(
                f"(seat ^ get(seats, place + {offset})) >> {line_bits} = 0"
                for offset in (-1, 1)
            )
        )
        .selectExpr(
            f"seat & {2**line_bits - 1} AS line",
            f"xxhash64(part, seat >> {line_bits}) AS bucket",
        )
    )
