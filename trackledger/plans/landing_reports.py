"""Reports on landed files. Each run lands one file, so windows over file-level rows stay small."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackledger.functions.json_values import is_blank
from trackledger.model import EFFECTIVE_START
from trackledger.operators.lines import (
    compute_file_statuses,
    is_broken,
    summarize_lines,
    staged_rows,
)
from trackledger.operators.merge import classify_changes
from trackledger.operators.records import flatten_payloads
from trackledger.operators.selection import LATEST_PER_LOAD, deduplicate_valid_records
from trackledger.plans.tracking import read_tracked_attributes
from trackledger.sources.exports import read_table
from trackledger.tables import LANDED_LINES, LOAD_LOG, TRACK_DIM, TRACKS_STAGING


def file_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each file would be loaded or skipped, its first malformed line and its invalid record count."""
    file_stats_df = (
        flatten_payloads(read_table(spark, data_dir, LANDED_LINES), "line_text")
        .withColumns(
            {
                "is_blank": is_blank("line_text"),
                "is_broken": F.isnull("track_id") & is_broken(),
            }
        )
        .groupBy("file_path")
        .agg(
            F.expr("max(landed_at) AS load_time"),
            F.expr("count(*) AS line_count"),
            F.expr("count_if(is_blank) AS blank_lines"),
            F.expr("count_if(is_broken) AS broken_lines"),
            F.expr("min(line_pos) FILTER (WHERE is_broken) AS first_broken_pos"),
            F.expr("count_if(fault IS NOT NULL AND NOT is_blank) AS unfit_lines"),
        )
    )
    return file_stats_df.selectExpr(
        "* EXCEPT (unfit_lines)",
        "IF(broken_lines > 0, 'skipped', 'loaded') AS status",
        "IF(broken_lines > 0, 0, line_count - blank_lines) AS rows_loaded",
        "IF(broken_lines > 0, 0, unfit_lines) AS invalid_records",
    )


def pending_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unmerged files with their load state and position in the processing queue."""
    files_df = (
        read_table(spark, data_dir, LANDED_LINES)
        .groupBy("file_path")
        .agg(
            F.max("landed_at").alias("load_time"),
            F.count_if(~is_blank("line_text")).alias("line_count"),
        )
    )
    progress_df = (
        read_table(spark, data_dir, LOAD_LOG)
        .groupBy("file_path")
        .agg(
            F.expr("any(step_name = 'merge' AND outcome = 'ok') AS is_merged"),
            F.expr("any(step_name = 'copy' AND outcome = 'ok') AS is_copied"),
            F.expr(
                "count(DISTINCT IF(outcome = 'failed', struct(step_name, logged_at), NULL)) AS failures"
            ),
        )
    )
    pending_df = files_df.join(progress_df, "file_path", "left").filter(
        "is_merged IS NOT TRUE"
    )
    return pending_df.selectExpr(
        *files_df.columns,
        "CASE WHEN is_copied THEN 'copied' WHEN is_copied IS NULL THEN 'unlogged' ELSE 'waiting' END AS state",
        "coalesce(failures, 0) AS failed_attempts",
        "row_number() OVER (ORDER BY load_time, file_path) AS queue_pos",
    )


def duplicate_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return files that duplicate an earlier file: the same non-blank lines with the same counts, in any order."""
    content_window = Window.partitionBy("content").orderBy("load_time", "file_path")
    return (
        _fingerprint_landed_files(spark, data_dir)
        .filter("content.line_count > 0")
        .withColumn("original_path", F.first("file_path").over(content_window))
        .filter("file_path != original_path")
        .select("file_path", "load_time", "original_path", "content.line_count")
    )


def reconcile_staging_with_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each staged load's lines with its landed file and report ``matches``, ``differs`` or ``gone``."""
    loads_df = (
        _with_digest(read_table(spark, data_dir, TRACKS_STAGING), "raw_track_data")
        .groupBy("file_path", "loaded_at")
        .agg(_content_fingerprint().alias("staged"))
    )
    return loads_df.join(
        _fingerprint_landed_files(spark, data_dir), "file_path", "left"
    ).selectExpr(
        "file_path",
        "loaded_at",
        "staged.line_count AS staged_lines",
        "content.line_count AS landed_lines",
        "CASE WHEN content IS NULL THEN 'gone' WHEN content = staged THEN 'matches' ELSE 'differs' END AS status",
    )


def backlog_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the merge of the landed files and count tracks by change type for each load."""
    lines_df = read_table(spark, data_dir, LANDED_LINES)
    staged_df = staged_rows(lines_df, compute_file_statuses(summarize_lines(lines_df)))
    records_df = flatten_payloads(
        staged_df, tracked=read_tracked_attributes(spark, data_dir)
    )
    observations_df = deduplicate_valid_records(records_df, LATEST_PER_LOAD).withColumn(
        EFFECTIVE_START, F.col("loaded_at")
    )
    change_types = ("new", "orphan", "changed", "unchanged", "stale")
    return (
        classify_changes(observations_df, read_table(spark, data_dir, TRACK_DIM))
        .groupBy("loaded_at")
        .agg(
            *(
                F.expr(
                    f"count_if(change_type = '{change_type}') AS {change_type}_tracks"
                )
                for change_type in change_types
            )
        )
    )


def _fingerprint_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    lines_df = _with_digest(read_table(spark, data_dir, LANDED_LINES), "line_text")
    return lines_df.groupBy("file_path").agg(
        F.max("landed_at").alias("load_time"), _content_fingerprint().alias("content")
    )


def _with_digest(lines_df: DataFrame, text_col: str) -> DataFrame:
    return lines_df.withColumn(
        "digest", F.when(~is_blank(text_col), F.sha2(text_col, 256))
    )


def _content_fingerprint() -> Column:
    """Fingerprint a group of lines by their count and the exact sums of four 60-bit chunks of their digests.

    Sums are order-independent and support partial aggregation, which avoids shuffling lines or comparing files
    pairwise.
    """
    chunk_sums = (
        f"sum(CAST(conv(substr(digest, {1 + 15 * index}, 15), 16, 10) AS DECIMAL(28)))"
        for index in range(4)
    )
    return F.expr(
        f"struct(count(digest) AS line_count, array({', '.join(chunk_sums)}) AS sums)"
    )
