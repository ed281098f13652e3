"""Exports: folders that store the pipeline's tables as plain Parquet, one ``<table>.parquet`` per table."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackledger.model import CURRENT_FLAG
from trackledger.operators.numbering import assign_sequential_ids
from trackledger.sources.filesystem import (
    UNLIMITED_FILE_AGE_OPTIONS,
    Folder,
    escape_glob,
)
from trackledger.sources.landing import LandingFolder
from trackledger.sources.scratch import Scratch
from trackledger.sources.warehouse import Warehouse
from trackledger.tables import LANDED_LINES, LOAD_LOG, TRACK_DIM, TRACKS_STAGING, Table

# Tables that persist the daily job's state between runs.
STATE_TABLES = (TRACK_DIM, TRACKS_STAGING, LOAD_LOG)

# Dry runs use a fixed timestamp so that their outputs can be compared.
DRY_RUN_TIME = datetime(2024, 9, 1)


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table with its declared schema from an export or a warehouse's committed snapshot."""
    folder = Folder(spark, data_dir)
    if folder.exists(_file_name(table)):
        return spark.read.schema(table.ddl).parquet(
            escape_glob(folder.locate(_file_name(table)))
        )
    snapshot = Warehouse(spark, data_dir).snapshot()
    if not snapshot.exists(table):
        raise FileNotFoundError(f"{data_dir} holds no table {table.name}")
    return snapshot.read(table)


def stream_table(
    spark: SparkSession, data_dir: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Read an exported table as a stream of its existing and newly added files."""
    reader = spark.readStream.schema(table.ddl).options(**UNLIMITED_FILE_AGE_OPTIONS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source rejects a path to a single file but accepts a glob that matches one.
    return reader.parquet(
        f"{escape_glob(Folder(spark, data_dir).location)}/{{{_file_name(table)}}}"
    )


def write_export(warehouse: Warehouse, landing: LandingFolder, export: str) -> None:
    """Copy the committed state tables and landed lines to a new export, for dry runs and file reports."""
    folder = Folder(warehouse.spark, export)
    snapshot = warehouse.snapshot()
    for table in STATE_TABLES:
        snapshot.read(table).write.parquet(folder.locate(_file_name(table)))
    with Scratch(warehouse.spark) as scratch:
        lines_df = assign_sequential_ids(
            scratch.keep(landing.read(landing.files())), "line_pos"
        )
        lines_df.write.parquet(folder.locate(_file_name(LANDED_LINES)))


def adopt(
    warehouse: Warehouse, export: str, tables: Sequence[Table] = STATE_TABLES
) -> None:
    """Initialize warehouse tables from an export. The export is linked, not copied, and must stay in place."""
    folder = Folder(warehouse.spark, export)
    with warehouse.change() as change:
        for table in tables:
            if not folder.exists(_file_name(table)):
                raise FileNotFoundError(f"{export} holds no table {table.name}")
            partitions = ("true", "false") if table.partition_by == CURRENT_FLAG else ()
            change.link(table, folder.locate(_file_name(table)), partitions)


def create_scratch_warehouse(
    spark: SparkSession, data_dir: str | None = None, *tables: Table
) -> Warehouse:
    """Create a temporary warehouse for a dry run, seeded with the given tables from an export."""
    warehouse = Warehouse(spark, Scratch(spark).locate("warehouse"))
    if tables:
        adopt(warehouse, data_dir, tables)
    return warehouse


def create_scratch_landing(spark: SparkSession) -> LandingFolder:
    """Create an empty temporary landing folder for a dry run."""
    return LandingFolder(spark, Scratch(spark).locate("landing"))


def restore_landing(
    spark: SparkSession, data_dir: str, prefix: str = ""
) -> LandingFolder:
    """Rebuild a landing folder from an export's landed lines, optionally limited to files under ``prefix``."""
    landing = create_scratch_landing(spark)
    landing.write(
        read_table(spark, data_dir, LANDED_LINES).filter(
            F.col("file_path").startswith(prefix)
        )
    )
    return landing


def _file_name(table: Table) -> str:
    return f"{table.name}.parquet"
