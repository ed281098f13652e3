"""Exactly-once streaming sink for the warehouse."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackledger.sources.scratch import cached
from trackledger.sources.warehouse import Change, Warehouse
from trackledger.tables import Table


def process_available_batches(
    stream_df: DataFrame,
    warehouse: Warehouse,
    stream_name: str,
    batch_fn: Callable[[Change, DataFrame], object],
    output_mode: str = "append",
) -> int:
    """Call ``batch_fn`` on each available micro-batch, resuming from the checkpoint for ``stream_name``.

    Each batch runs in one warehouse transaction, which also records the batch ID. If the job stops between the
    warehouse commit and Spark's own commit, the replayed batch is skipped. Returns the number of batches applied.
    """
    last_batch_key = f"last_batch:{stream_name}"
    applied_batch_ids = []

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        with warehouse.change() as change:
            last_committed_id = change.notes.get(last_batch_key, -1)
            if batch_id < last_committed_id:
                raise RuntimeError(
                    f"the checkpoint of {stream_name} is behind what the warehouse has published"
                )
            if batch_id == last_committed_id:
                # Stateful operators commit their state only when the batch is evaluated.
                batch_df.write.format("noop").mode("append").save()
                return
            batch_fn(change, batch_df)
            change.notes[last_batch_key] = batch_id
        applied_batch_ids.append(batch_id)

    (
        stream_df.writeStream.outputMode(output_mode)
        .option(
            "checkpointLocation", warehouse.folder.locate(f"_checkpoints/{stream_name}")
        )
        .foreachBatch(commit_batch)
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    return len(applied_batch_ids)


def get_affected_partitions(table: Table, df: DataFrame) -> list[str]:
    """Return the distinct values of the table's partition column in ``df``, as strings."""
    return [
        partition
        for (partition,) in df.select(F.col(table.partition_by).cast("string"))
        .distinct()
        .collect()
    ]


def repartition_for_write(table: Table, df: DataFrame) -> DataFrame:
    """Rebalance ``df`` by the table's partition column to avoid small files while splitting large partitions."""
    return df.hint("rebalance", table.partition_by)


def upsert(
    change: Change,
    table: Table,
    keys_df: DataFrame,
    update_fn: Callable[[DataFrame], DataFrame],
) -> None:
    """Replace the table rows matching ``keys_df`` with the result of applying ``update_fn`` to them.

    ``keys_df`` must include the partition column. Only the key columns of the affected partitions are scanned, and
    only files containing a matching key are read in full, once each.
    """
    partitions = (
        get_affected_partitions(table, keys_df) if change.has_files(table) else []
    )
    with cached(change.take_out(table, keys_df, partitions)) as rows_to_rewrite_df:
        matched_df, unmatched_df = (
            rows_to_rewrite_df.join(keys_df, keys_df.columns, join_type)
            for join_type in ("left_semi", "left_anti")
        )
        change.rewrite(
            table,
            unmatched_df,
            partitions=[],
            added=repartition_for_write(table, update_fn(matched_df)),
        )
