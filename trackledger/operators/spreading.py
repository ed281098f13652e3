"""Size-based broadcasting and repartitioning of DataFrames."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackledger.sources.filesystem import Folder
from trackledger.sources.scratch import materialize

_BYTES_PER_TASK = 1 << 17
# Below the minimum a shuffle costs more than it saves; above the maximum, the scan can already split by row group.
_MIN_REPARTITION_BYTES = 4 * _BYTES_PER_TASK
_MAX_REPARTITION_BYTES = 1 << 28

_MAX_BROADCAST_ROWS = 100_000


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize a narrow per-file or per-run summary and broadcast it unless it exceeds the row limit.

    The planner estimates such a summary to be as large as its input, and would shuffle the other side of
    the join by file or run, which can be heavily skewed.
    """
    arrow_table = df.limit(_MAX_BROADCAST_ROWS + 1).toArrow()
    if len(arrow_table) > _MAX_BROADCAST_ROWS:
        return materialize(df)
    return F.broadcast(df.sparkSession.createDataFrame(arrow_table, df.schema))


def repartition_if_few_files(df: DataFrame) -> DataFrame:
    """Repartition ``df`` to increase parallelism if it has far fewer input files than there are cores.

    JSON text compresses so well that one Parquet row group, which only one task can read, may take a minute to
    parse. Streaming DataFrames and inputs with no files, many files or large files are returned unchanged.
    """
    if df.isStreaming:
        return df
    spark, files = df.sparkSession, df.inputFiles()
    cores = spark.sparkContext.defaultParallelism
    if len(files) > cores // 4:
        return df
    total_bytes = sum(Folder(spark, unquote(file)).size() for file in files)
    return (
        df.repartition(min(cores, total_bytes // _BYTES_PER_TASK))
        if _MIN_REPARTITION_BYTES <= total_bytes <= _MAX_REPARTITION_BYTES
        else df
    )
