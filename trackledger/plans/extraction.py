"""End-to-end daily job: extract records from catalog API responses, then land, load and merge them."""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackledger.functions.times import timestamp_ntz_lit
from trackledger.model import HISTORY_COLUMNS, Attribute
from trackledger.operators.records import flatten_payloads, record_to_json
from trackledger.operators.responses import (
    REQUEST_KEY,
    enriched_records,
    join_album_responses,
    parse_responses,
)
from trackledger.operators.selection import ONE_PER_RUN
from trackledger.operators.spreading import broadcast_if_small
from trackledger.plans.load_log import (
    log_step,
    logging_failure,
    create_file_paths_df,
    filter_successful_steps,
)
from trackledger.plans.loading import load_files, mark_superseded
from trackledger.plans.merging import MergeCounts, merge_staging
from trackledger.session import run_concurrently
from trackledger.sources.exports import (
    DRY_RUN_TIME,
    read_table,
    create_scratch_landing,
    create_scratch_warehouse,
)
from trackledger.sources.landing import LandingFolder, run_file_path
from trackledger.sources.scratch import cached
from trackledger.sources.warehouse import Change, Snapshot, Warehouse
from trackledger.tables import (
    ALBUM_DETAILS,
    ALBUM_TRACK_PAGES,
    LOAD_LOG,
    RECORD_FIELDS,
    RELEASE_PAGES,
    TRACK_DIM,
    TRACK_RECORDS,
    TRACKS_STAGING,
    Table,
)

_LOG = logging.getLogger(__name__)

ENRICHED_RECORDS = Table(
    "extracts",
    "enriched_records",
    {
        "run_at": "timestamp_ntz",
        "requested_album_id": "string",
        "item_pos": "int",
        "raw_track_data": "string",
    },
)
UNFETCHED_ALBUMS = Table(
    "rejects",
    "unfetched_albums",
    {
        "run_at": "timestamp_ntz",
        "album_id": "string",
        "lacks_details": "boolean",
        "lacks_tracks": "boolean",
    },
)


class Responses(NamedTuple):
    """Raw catalog API responses for any number of runs."""

    release_pages: DataFrame
    album_details: DataFrame
    track_pages: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> Responses:
        return cls(
            *(
                read_table(spark, data_dir, table)
                for table in (RELEASE_PAGES, ALBUM_DETAILS, ALBUM_TRACK_PAGES)
            )
        )


class RunCounts(NamedTuple):
    """Counts for each stage of the daily job."""

    albums_found: int = 0
    albums_unfetched: int = 0
    landed_files: int = 0
    staged_rows: int = 0
    merge: MergeCounts = MergeCounts()


class RunReport(NamedTuple):
    """Run summary. ``outcome`` is fetch_failed, no_records, land_failed, load_failed, merge_failed or merged."""

    run_at: datetime
    file_path: str
    albums_found: int
    albums_unfetched: int
    record_count: int
    outcome: str


def extract(warehouse: Warehouse, responses: Responses) -> int:
    """Write the enriched records from ``responses`` and record listed albums skipped due to a missing response."""
    with warehouse.change() as change, cached(
        join_album_responses(*responses)
    ) as albums:
        _update_unfetched_albums(change, responses, albums)
        return change.replace(ENRICHED_RECORDS, enriched_records(albums))


def _update_unfetched_albums(
    change: Change, responses: Responses, albums: DataFrame
) -> None:
    """Replace the unfetched album rows for the runs in ``responses``, leaving other runs unchanged."""
    fetch_status = albums.selectExpr(
        *REQUEST_KEY,
        "inherited IS NULL AS lacks_details",
        "tracks IS NULL AS lacks_tracks",
    )
    unfetched = fetch_status.filter("lacks_details OR lacks_tracks")
    if not change.has_files(UNFETCHED_ALBUMS):
        change.append(UNFETCHED_ALBUMS, unfetched)
        return
    runs = broadcast_if_small(responses.release_pages.select("run_at").distinct())
    existing = change.read(UNFETCHED_ALBUMS).join(runs, "run_at", "left_semi")
    if not existing.exceptAll(unfetched).union(unfetched.exceptAll(existing)).isEmpty():
        other_run_rows = change.take_out(UNFETCHED_ALBUMS, runs).join(
            runs, "run_at", "left_anti"
        )
        change.rewrite(UNFETCHED_ALBUMS, other_run_rows, partitions=[], added=unfetched)


def land_records(landing: LandingFolder, records: DataFrame) -> list[str]:
    """Write typed records to one landing file per ``run_at`` and return the file paths."""
    return landing.write(
        records.select(
            run_file_path().alias("file_path"), record_to_json().alias("line_text")
        )
    )


def run_daily(
    warehouse: Warehouse,
    landing: LandingFolder,
    responses: Responses,
    run_time: datetime,
    report: Callable[[RunReport], object] = _LOG.info,
) -> RunCounts:
    """Extract, land, load and merge all unmerged runs in ``responses`` in chronological order.

    Records use their run's start time as the load timestamp. A run with no tracks writes no landing file, but any
    backlog from earlier runs is still processed. Listed albums with a missing response are recorded. An error in
    any stage aborts the job before the dimension changes; landing and merge failures are first written to the load
    log. ``report`` is called with each run's result whether the job succeeds or fails.
    """
    pending = _filter_unmerged_runs(warehouse.snapshot(), responses)
    run_reports, outcome = [], "land_failed"
    try:
        with cached(join_album_responses(*pending)) as albums:
            run_reports = _build_initial_run_reports(pending, albums)
            file_paths = [run.file_path for run in run_reports if run.record_count]
            _land_fetched_albums(
                warehouse, landing, pending, albums, file_paths, run_time
            )
        outcome = "load_failed"
        staged_count = load_files(warehouse, landing, run_time)
        outcome = "merge_failed"
        staged_files = warehouse.read(TRACKS_STAGING).select("file_path").distinct()
        with logging_failure(warehouse, "merge", staged_files, run_time):
            merge_counts = merge_staging(warehouse, run_time, ONE_PER_RUN)
        outcome = "merged"
    finally:
        for run in run_reports:
            report(run._replace(outcome=outcome) if run.record_count else run)
    found_count = sum(run.albums_found for run in run_reports)
    unfetched_count = sum(run.albums_unfetched for run in run_reports)
    return RunCounts(
        found_count, unfetched_count, len(file_paths), staged_count, merge_counts
    )


def _build_initial_run_reports(
    responses: Responses, albums: DataFrame
) -> list[RunReport]:
    """Build one report per run, defaulting to the outcome that applies if the run has no records."""
    album_counts = albums.selectExpr(
        "run_at",
        "album_id",
        "inherited IS NULL OR tracks IS NULL AS is_unfetched",
        "IF(is_unfetched, 0, size(array_compact(tracks))) AS records",
    )
    pages = parse_responses(responses.release_pages).selectExpr(
        "run_at", "document IS NOT NULL AS is_usable"
    )
    run_stats = (
        pages.unionByName(album_counts, allowMissingColumns=True)
        .groupBy("run_at", run_file_path(with_fraction=True))
        .agg(
            F.count("album_id"),
            F.count_if("is_unfetched"),
            F.expr("coalesce(sum(records), 0)"),
            F.expr("IF(any(is_usable), 'no_records', 'fetch_failed')"),
        )
    )
    return sorted(RunReport(*row) for row in run_stats.collect())


def _land_fetched_albums(
    warehouse: Warehouse,
    landing: LandingFolder,
    responses: Responses,
    albums: DataFrame,
    file_paths: list[str],
    run_time: datetime,
) -> None:
    """Write the records of fetched ``albums`` to ``file_paths`` while concurrently recording unfetched albums."""

    def record_unfetched_albums() -> None:
        with warehouse.change() as change:
            _update_unfetched_albums(change, responses, albums)

    if not file_paths:
        return record_unfetched_albums()
    records = enriched_records(albums).withColumn(
        "file_path", run_file_path(with_fraction=True)
    )
    lines = records.selectExpr(
        "file_path", "run_at AS landed_at", "raw_track_data AS line_text"
    )
    files = create_file_paths_df(warehouse.spark, file_paths)
    mark_superseded(warehouse, file_paths)
    with logging_failure(warehouse, "land", files, run_time):
        run_concurrently(
            warehouse.spark, lambda: landing.write(lines), record_unfetched_albums
        )
    with warehouse.change() as change:
        log_step(change, "land", files, run_time)


def _filter_unmerged_runs(snapshot: Snapshot, responses: Responses) -> Responses:
    """Filter ``responses`` to unmerged runs, using a literal IN list so predicate pushdown skips the other runs."""
    if not snapshot.has_files(LOAD_LOG):
        return responses
    runs = responses.release_pages.select(
        "run_at", run_file_path(with_fraction=True).alias("file_path")
    ).distinct()
    unmerged = runs.join(
        filter_successful_steps(snapshot.read(LOAD_LOG), "merge"),
        "file_path",
        "left_anti",
    )
    run_timestamps = [timestamp_ntz_lit(run.run_at) for run in unmerged.collect()]
    return Responses(
        *(df.filter(F.col("run_at").isin(run_timestamps)) for df in responses)
    )


def extract_enriched_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract records from an export's responses and return their main fields, including for invalid records."""
    warehouse = create_scratch_warehouse(spark)
    extract(warehouse, Responses.read(spark, data_dir))
    raw_release_date = Attribute("release_date", "string", "album.release_date")
    return flatten_payloads(
        warehouse.read(ENRICHED_RECORDS), extra=[raw_release_date]
    ).select(
        *("run_at", "requested_album_id", "item_pos"),
        *(
            "track_id",
            "track_name",
            "duration_ms",
            "is_explicit",
            "preview_url",
            "primary_artist_id",
        ),
        *("album_id", "album_name", "release_date", "album_type", "popularity"),
    )


def land_track_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an export's fetched records to landing files, then read them back and return them."""
    landing = create_scratch_landing(spark)
    lines = landing.read(
        land_records(landing, read_table(spark, data_dir, TRACK_RECORDS))
    )
    schema = ", ".join(f"{name} {sql_type}" for name, sql_type in RECORD_FIELDS.items())
    record = F.from_json("line_text", schema, {"mode": "FAILFAST"})
    return lines.select("file_path", F.inline(F.array(record))).selectExpr(
        *(
            "file_path",
            "id",
            "name",
            "duration_ms",
            "explicit",
            "popularity",
            "preview_url",
        ),
        *(
            "album.id AS album_id",
            "album.name AS album_name",
            "album.release_date",
            "album.album_type",
        ),
        *("artists.id AS artist_ids", "artists.name AS artist_names"),
    )


def daily_run_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job on an export's responses and dimension, and return the resulting history."""
    warehouse = create_scratch_warehouse(spark, data_dir, TRACK_DIM)
    run_daily(
        warehouse,
        create_scratch_landing(spark),
        Responses.read(spark, data_dir),
        DRY_RUN_TIME,
    )
    return warehouse.read(TRACK_DIM).select(*HISTORY_COLUMNS)
