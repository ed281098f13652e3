"""Find records with duplicate 64-bit keys in a large dataset of small records.

Most MinHash buckets and anchors in a corpus occur only once. Shuffling and sorting them as individual rows would
cost more than computing them, so they are serialized into blocks, one per input batch and key partition. The number
of key partitions scales with the record count to keep each partition small.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from trackledger.llm.arrays import mark_run_starts
from trackledger.llm.frames import get_shuffle_partitions

_RECORDS_PER_PART = 1 << 19
_PARTS_PER_PARTITION = 8
_NUMPY_TYPES = {"bigint": "<i8", "int": "<i4"}


def find_records_with_shared_keys(
    df: DataFrame,
    extract_records: Callable[[pa.RecordBatch], Mapping[str, np.ndarray]],
    fields: Mapping[str, str],
    key: str,
    estimated_count: int,
) -> DataFrame:
    """Extract records from the batches of ``df`` and return those whose ``key`` occurs more than once.

    ``extract_records`` returns an array for each of the ``fields``, which must be int or bigint. It may also return
    a ``shared`` mask marking records to keep unconditionally. ``estimated_count`` is the approximate total number of
    extracted records. ``df`` must have a deterministic order so that a retried task produces the same blocks.

    Only the first record for a key in each batch goes to that key's partition. The rest are known duplicates and are
    salted across all partitions, so even a hot key concentrates only one record per batch.
    """
    record_dtype = np.dtype(
        [
            *((name, _NUMPY_TYPES[sql_type]) for name, sql_type in fields.items()),
            ("shared", "?"),
        ]
    )
    # An odd modulus makes the partition depend on all bits of the key.
    num_parts = (
        max(
            estimated_count // _RECORDS_PER_PART,
            _PARTS_PER_PARTITION * get_shuffle_partitions(df.sparkSession),
        )
        | 1
    )

    def partition_records(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in map(extract_records, batches):
            records = np.zeros(len(columns[key]), record_dtype)
            for name, values in columns.items():
                records[name] = values
            first_indices, is_duplicate = _find_key_occurrences(columns[key])
            records["shared"] |= is_duplicate
            salt = np.arange(len(records))
            salt[first_indices] = 0
            yield _serialize_blocks(records, (columns[key] + salt) % num_parts)

    def filter_shared_records(blocks: pa.Table) -> pa.Table:
        records = np.frombuffer(b"".join(blocks["block"].to_pylist()), record_dtype)
        _, is_duplicate = _find_key_occurrences(np.ascontiguousarray(records[key]))
        shared_records = records.compress(records["shared"] | is_duplicate)
        return pa.table(
            {name: np.ascontiguousarray(shared_records[name]) for name in fields}
        )

    schema = ", ".join(f"{name} {sql_type}" for name, sql_type in fields.items())
    return (
        df.mapInArrow(partition_records, "part bigint, block binary")
        .groupBy("part")
        .applyInArrow(filter_shared_records, schema)
    )


def _find_key_occurrences(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index of each distinct key and a mask of all entries whose key occurs more than once."""
    order = np.argsort(keys)
    starts = np.flatnonzero(mark_run_starts(keys[order]))
    first_indices = np.minimum.reduceat(order, starts)
    is_duplicate = np.ones(len(keys), bool)
    is_duplicate[first_indices] = np.diff(starts, append=len(keys)) > 1
    return first_indices, is_duplicate


def _serialize_blocks(records: np.ndarray, part_ids: np.ndarray) -> pa.RecordBatch:
    """Serialize the records into one binary ``block`` per non-empty key partition (``part``)."""
    order = np.argsort(part_ids)
    starts = np.flatnonzero(mark_run_starts(part_ids[order]))
    offsets = np.append(starts, len(records)) * records.itemsize
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(records.take(order).view(np.uint8)),
    ]
    blocks = pa.Array.from_buffers(pa.large_binary(), len(starts), buffers).cast(
        pa.binary()
    )
    return pa.record_batch({"part": part_ids[order[starts]], "block": blocks})
