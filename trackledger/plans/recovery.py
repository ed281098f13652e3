"""Recovery jobs: reprocess quarantined records and retry failed runs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from contextlib import suppress
from datetime import datetime
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackledger.model import ATTRIBUTE_NAMES, HISTORY_COLUMNS
from trackledger.operators.records import flatten_payloads, get_rejected_records
from trackledger.operators.selection import LATEST_PER_LOAD
from trackledger.plans.extraction import Responses, RunReport, run_daily
from trackledger.plans.merging import MergeCounts, merge_rows
from trackledger.plans.tracking import lenient_attributes, set_lenient_attributes
from trackledger.sources.exports import (
    DRY_RUN_TIME,
    read_table,
    create_scratch_landing,
    create_scratch_warehouse,
)
from trackledger.sources.landing import LandingFolder
from trackledger.sources.warehouse import Change, Snapshot, Warehouse
from trackledger.tables import (
    ATTRIBUTE_LIMITS,
    LOAD_LOG,
    QUARANTINE,
    TRACK_DIM,
    TRACKS_STAGING,
)


def release_quarantine(
    warehouse: Warehouse,
    run_time: datetime,
    limits: Mapping[str, int] | None = None,
    lenient: Sequence[str] = (),
) -> MergeCounts:
    """Relax the dimension's validation rules and merge the quarantined records that now pass, in load order.

    ``limits`` maps attributes to increased maximum lengths. For attributes in ``lenient``, a value that fails to cast
    becomes null instead of invalidating the record. The new rules also apply to later merges. Records that are still
    invalid stay in quarantine, with their rejection reason recomputed under the new rules.
    """
    limits = limits or {}
    with warehouse.change() as change:
        current_limits = change.declared(TRACK_DIM).limits
        invalid_attributes = [
            name
            for name in limits
            if name not in ATTRIBUTE_LIMITS or limits[name] < current_limits[name]
        ]
        invalid_attributes += [name for name in lenient if name not in ATTRIBUTE_NAMES]
        if invalid_attributes:
            raise ValueError(
                f"{invalid_attributes} must be attributes, and their limits can only grow"
            )
        change.set_limits(TRACK_DIM, limits)
        set_lenient_attributes(change, {*lenient_attributes(change), *lenient})
        quarantined_df = change.read(QUARANTINE).select(*TRACKS_STAGING.columns)
        change.clear(QUARANTINE)
        return merge_rows(change, quarantined_df, run_time, LATEST_PER_LOAD)


def replay_quarantine(
    spark: SparkSession,
    data_dir: str,
    name_limit: int = 1024,
    lenient: Sequence[str] = ("album_release_date",),
) -> DataFrame:
    """Quarantine an export's invalid staged records, reprocess them with higher name limits and return the history."""
    warehouse = create_scratch_warehouse(spark, data_dir, TRACK_DIM)
    warehouse.store(
        QUARANTINE,
        get_rejected_records(
            flatten_payloads(read_table(spark, data_dir, TRACKS_STAGING))
        ),
    )
    limits = {
        name: name_limit for name in ("track_name", "album_name", "primary_artist_name")
    }
    release_quarantine(warehouse, DRY_RUN_TIME, limits, lenient)
    return warehouse.read(TRACK_DIM).select(*HISTORY_COLUMNS)


class InjectedStorageError(OSError):
    """Simulated storage failure raised during fault injection."""


class _FailingLanding(LandingFolder):
    def write(self, lines: DataFrame) -> list[str]:
        raise InjectedStorageError("the landing folder takes no files")


class _FailingChange(Change):
    def __init__(self, warehouse: Warehouse, version: int):
        super().__init__(warehouse, version)
        self._had_staged_rows = self.has_files(TRACKS_STAGING)

    def publish(self) -> None:
        if self._had_staged_rows and not self.has_files(TRACKS_STAGING):
            raise InjectedStorageError("a merge cannot be published")
        super().publish()


class _FailingWarehouse(Warehouse):
    """Warehouse that fails every merge at commit time, after all its tables are written."""

    def begin(self) -> Change:
        return _FailingChange(self, self.version())


def run_failure_journal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job with landing failures, then merge failures, then no faults, and return each run's outcome."""
    warehouse = create_scratch_warehouse(spark, data_dir, TRACK_DIM)
    landing = create_scratch_landing(spark)
    scenarios = [
        (warehouse, _FailingLanding(spark, landing.folder.location)),
        (_FailingWarehouse(spark, warehouse.folder.location), landing),
        (warehouse, landing),
    ]
    journal_dfs = []
    for attempt, storage in enumerate(scenarios, 1):
        reports: list[RunReport] = []
        with suppress(InjectedStorageError):
            run_daily(
                *storage,
                Responses.read(spark, data_dir),
                DRY_RUN_TIME,
                report=reports.append,
            )
        journal_dfs.append(
            _build_journal_entries(attempt, reports, warehouse.snapshot())
        )
    return reduce(DataFrame.union, journal_dfs)


def _build_journal_entries(
    attempt: int, reports: Sequence[RunReport], snapshot: Snapshot
) -> DataFrame:
    """Combine each run report with its logged failure count and the dimension's distinct track count."""
    arrow_types = [
        pa.timestamp("us"),
        pa.string(),
        pa.int64(),
        pa.int64(),
        pa.int64(),
        pa.string(),
    ]
    reports_df = snapshot.spark.createDataFrame(
        pa.Table.from_pylist(
            [report._asdict() for report in reports],
            pa.schema(zip(RunReport._fields, arrow_types)),
        ),
        "run_at timestamp_ntz, file_path string, albums_found bigint, albums_unfetched bigint, record_count bigint, "
        "outcome string",
    )
    failures_df = snapshot.read(LOAD_LOG).filter(
        "step_name IN ('land', 'merge') AND outcome = 'failed'"
    )
    track_count_df = snapshot.read(TRACK_DIM).agg(F.count_distinct("track_id"))
    return reports_df.join(
        failures_df.groupBy("file_path").count(), "file_path", "left"
    ).select(
        F.lit(attempt).alias("attempt"),
        *reports_df.drop("file_path").columns,
        F.coalesce("count", F.lit(0)).alias("failures_logged"),
        track_count_df.scalar().alias("dimension_tracks"),
    )
