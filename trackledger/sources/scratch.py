"""Intermediate results, stored in the cluster's shared checkpoint directory so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from trackledger.sources.filesystem import Folder, escape_glob


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="trackledger-"))
    return sc.getCheckpointDir()


class Scratch(Folder):
    """A new folder under ``spark.checkpoint.dir``, for intermediate tables and rehearsals.

    It is removed at the end of a ``with`` block, or else when the application ends, because a DataFrame that
    was handed to the caller may still read from it.
    """

    def __init__(self, spark: SparkSession):
        super().__init__(
            spark, f"{_get_checkpoint_dir(spark)}/trackledger-{uuid.uuid4().hex}"
        )
        self.create()
        self._fs.deleteOnExit(self._path(""))

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` by writing them to Parquet and reading them back.

        This truncates the lineage and gives the planner accurate size statistics: it uses a broadcast join only if
        the data is below ``spark.sql.autoBroadcastJoinThreshold``, and otherwise splits skewed partitions.
        """
        dir_name = uuid.uuid4().hex
        rows.write.parquet(self.locate(dir_name))
        return self._read(dir_name, like=rows)

    def keep_apart(
        self, rows: DataFrame, flag_column: str
    ) -> tuple[DataFrame | None, DataFrame | None]:
        """Materialize ``rows`` split by ``flag_column``. Return the (true, false) partitions, each None if empty."""
        dir_name = uuid.uuid4().hex
        rows.write.parquet(self.locate(dir_name), partitionBy=flag_column)
        partition_paths = (
            f"{dir_name}/{flag_column}=true",
            f"{dir_name}/{flag_column}=false",
        )
        return tuple(
            self._read(path, like=rows.drop(flag_column)) if self.exists(path) else None
            for path in partition_paths
        )

    def _read(self, path: str, like: DataFrame) -> DataFrame:
        return like.sparkSession.read.schema(like.schema).parquet(
            escape_glob(self.locate(path))
        )

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *_) -> None:
        self._fs.cancelDeleteOnExit(self._path(""))
        self._fs.delete(self._path(""), True)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in scratch space that is retained until the application ends."""
    return Scratch(rows.sparkSession).keep(rows)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block. Lost cache blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
