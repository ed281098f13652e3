"""Data quality checks for the track dimension: SCD Type 2 integrity and reconciliation with the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackledger.functions.hashing import row_hash
from trackledger.model import END, CURRENT_FLAG, EFFECTIVE_START, VERSION_NUMBER
from trackledger.operators.ordering import KeyedWindow, apply_with_skew_handling
from trackledger.operators.ranking import newest
from trackledger.operators.records import flatten_records, filter_valid_records
from trackledger.operators.temporal import get_current_rows, history_window
from trackledger.plans.tracking import read_tracked_attributes
from trackledger.sources.exports import read_table
from trackledger.tables import TRACK_DIM, TRACK_RECORDS

# Maps each rule to a SQL aggregate that counts a track's violations, using adjacent rows in history order.
_RULES = {
    "no_current": f"IF(count_if({CURRENT_FLAG}) = 0, 1L, 0L)",
    "many_current": f"IF(count_if({CURRENT_FLAG}) > 1, count_if({CURRENT_FLAG}), 0L)",
    "flag_mismatch": f"count_if({CURRENT_FLAG} = ({END} IS NOT NULL))",
    "empty_interval": f"count_if({END} <= {EFFECTIVE_START})",
    "gap": f"count_if({END} < following.{EFFECTIVE_START})",
    "overlap": f"count_if(following IS NOT NULL AND ({END} IS NULL OR {END} > following.{EFFECTIVE_START}))",
    "wrong_version": f"count_if(NOT {VERSION_NUMBER} <=> place)",
    "repeated_hash": "count_if(row_hash = previous.row_hash)",
    "missing_required": f"count_if({' OR '.join(f'{name} IS NULL' for name in TRACK_DIM.required)})",
}


def find_rule_violations(dim_df: DataFrame) -> DataFrame:
    """Return one row per track and violated SCD Type 2 rule, with the number of ``violations``.

    Besides the interval, flag and version rules, ``missing_required`` counts rows with a null in a required
    column, and ``repeated_key`` counts rows with a duplicate surrogate key, reported under their lowest track ID.
    """

    def count_violations(versions_df: DataFrame, window: KeyedWindow) -> DataFrame:
        windowed_df = window.scan(
            versions_df, previous=["row_hash"], following=[EFFECTIVE_START]
        )
        return windowed_df.groupBy("track_id").agg(
            *(F.expr(f"{count_expr} AS {rule}") for rule, count_expr in _RULES.items())
        )

    versions_df = dim_df.select(
        "track_sk",
        "track_id",
        "row_hash",
        EFFECTIVE_START,
        END,
        CURRENT_FLAG,
        VERSION_NUMBER,
    )
    rule_counts_df = apply_with_skew_handling(
        versions_df, history_window(), count_violations
    ).unpivot("track_id", list(_RULES), "rule_name", "violations")
    duplicate_keys_df = (
        versions_df.groupBy("track_sk")
        .agg(F.min("track_id").alias("track_id"), F.count("track_sk").alias("uses"))
        .filter("uses > 1")
        .groupBy("track_id")
        .agg(
            F.lit("repeated_key").alias("rule_name"), F.sum("uses").alias("violations")
        )
    )
    return rule_counts_df.filter("violations > 0").unionByName(duplicate_keys_df)


def dimension_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dimension's integrity violations per track; empty if all checks pass."""
    return find_rule_violations(read_table(spark, data_dir, TRACK_DIM))


def row_hash_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows whose stored and recomputed hashes differ; the next merge would create spurious versions for them."""
    hashed_df = read_table(spark, data_dir, TRACK_DIM).withColumn(
        "computed_hash", row_hash(read_tracked_attributes(spark, data_dir))
    )
    mismatched_df = hashed_df.filter("row_hash != computed_hash")
    return mismatched_df.selectExpr(
        "track_sk", "track_id", CURRENT_FLAG, "row_hash AS stored_hash", "computed_hash"
    )


def reconcile_dimension_with_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tracks whose current row differs from the latest valid feed record as of the dimension's last load."""
    dim_df = read_table(spark, data_dir, TRACK_DIM)
    last_load_time = dim_df.select(F.max(EFFECTIVE_START)).scalar()
    records_df = read_table(spark, data_dir, TRACK_RECORDS).filter(
        F.col("run_at") <= last_load_time
    )
    feed_df = newest(
        filter_valid_records(
            flatten_records(records_df, read_tracked_attributes(spark, data_dir))
        ),
        ["track_id"],
        ["run_at", "record_no"],
    )
    status_expr = """CASE WHEN dim_hash IS NULL THEN 'only_feed'
                     WHEN feed_hash IS NULL THEN 'only_dimension'
                     ELSE 'differs' END"""
    return (
        feed_df.selectExpr("track_id", "row_hash AS feed_hash", "run_at AS feed_run_at")
        .join(
            get_current_rows(dim_df).selectExpr(
                "track_id", "row_hash AS dim_hash", "track_sk"
            ),
            "track_id",
            "full",
        )
        .filter("NOT feed_hash <=> dim_hash")
        .selectExpr(
            "track_id",
            f"{status_expr} AS status",
            "feed_hash",
            "feed_run_at",
            "dim_hash",
            "track_sk",
        )
    )


def album_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return album attributes that conflict across an album's current tracks, with the value from the latest row.

    Album attributes are denormalized onto each track and are only refreshed when that track gets a new version.
    """
    album_columns = ["album_name", "album_release_date", "album_type", "popularity"]
    value_counts_df = (
        get_current_rows(read_table(spark, data_dir, TRACK_DIM))
        .filter("album_id IS NOT NULL")
        .withColumns({name: F.col(name).cast("string") for name in album_columns})
        .unpivot(
            ["album_id", EFFECTIVE_START, "track_sk"],
            album_columns,
            "attribute",
            "value",
        )
        .groupBy("album_id", "attribute", "value")
        .agg(
            F.count("*").alias("tracks"),
            F.max(F.struct(EFFECTIVE_START, "track_sk")).alias("newest"),
        )
    )
    attribute_stats_df = value_counts_df.groupBy("album_id", "attribute").agg(
        F.expr("count(*) AS value_count"),
        F.expr("max_by(value, newest) AS newest_value"),
        F.expr("sum(tracks) - max_by(tracks, newest) AS outdated_tracks"),
    )
    return attribute_stats_df.filter("value_count > 1")
