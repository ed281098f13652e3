"""Classify the lines of landed files as valid, blank or malformed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackledger.functions.json_values import is_blank, is_json
from trackledger.operators.spreading import broadcast_if_small


def is_broken(line_col: str = "line_text") -> Column:
    """Return whether a line is malformed: neither blank nor exactly one JSON value."""
    return ~is_blank(line_col) & ~is_json(line_col)


def summarize_lines(lines: DataFrame) -> DataFrame:
    """Count lines per file and distinct ``broken_line``. Valid and blank lines are grouped under null."""
    return lines.groupBy(
        "file_path", F.when(is_broken(), F.col("line_text")).alias("broken_line")
    ).agg(F.count("*").alias("occurrences"), F.max("landed_at").alias("landed_at"))


def compute_file_statuses(line_summary: DataFrame) -> DataFrame:
    """Compute each file's ``loaded_at`` (when its last part landed) and ``is_skipped`` (it has a malformed line).

    The result is computed eagerly so downstream steps can reuse it.
    """
    status_aggs = F.max("landed_at").alias("loaded_at"), F.expr(
        "count(broken_line) > 0 AS is_skipped"
    )
    return broadcast_if_small(line_summary.groupBy("file_path").agg(*status_aggs))


def staged_rows(lines: DataFrame, file_statuses: DataFrame) -> DataFrame:
    """Convert lines to staging table rows, excluding blank lines and skipped files."""
    return (
        lines.filter(~is_blank("line_text"))
        .join(file_statuses.filter("NOT is_skipped"), "file_path")
        .selectExpr("line_text AS raw_track_data", "file_path", "loaded_at")
    )
