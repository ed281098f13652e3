"""SCD Type 2 merge for any dimension with a ``row_hash`` and the validity columns.

Snapshots are rows with the business key, ``row_hash`` and an effective start, unique per key and start. They may
span many loads: the result is the same as merging each load in turn, but the dimension is joined only once.
A key has no more snapshots than there are loads, which bounds the window size.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackledger.functions.times import timestamp_ntz_lit
from trackledger.model import (
    END,
    CURRENT_FLAG,
    EFFECTIVE_START,
    TRACK_KEYS,
    VERSION_NUMBER,
    DimensionKeys,
)
from trackledger.operators.history import version_number


def classify_changes(
    snapshots: DataFrame, dimension: DataFrame, keys: DimensionKeys = TRACK_KEYS
) -> DataFrame:
    """Add ``change_type``, along with the key's ``current`` row and ``last_version`` from the dimension.

    ============  ====================================================================
    ``new``       the key is not in the dimension
    ``orphan``    the key has history, but no row flagged as current
    ``unchanged`` the hash matches the version that is current at that point
    ``stale``     the hash differs, but the snapshot is no newer than the current row
    ``changed``   otherwise
    ============  ====================================================================
    """
    current_state = dimension.groupBy(keys.business).agg(
        F.expr(
            f"max(IF({CURRENT_FLAG}, struct({EFFECTIVE_START}, {keys.surrogate}, row_hash), NULL)) AS current"
        ),
        F.expr(f"coalesce(max({VERSION_NUMBER}), 0) AS last_version"),
    )
    is_late = f"{EFFECTIVE_START} <= current.{EFFECTIVE_START}"
    # Unless a snapshot is late-arriving, its hash becomes the current one, whether or not it added a version.
    previous_hash = F.lag(F.expr(f"IF({is_late}, NULL, row_hash)")).over(
        Window.partitionBy(keys.business).orderBy(EFFECTIVE_START)
    )
    change_type = F.expr(
        f"""CASE WHEN _hash_before IS NULL THEN IF(last_version IS NULL, 'new', 'orphan')
                 WHEN _hash_before = row_hash THEN 'unchanged'
                 WHEN {is_late} THEN 'stale'
                 ELSE 'changed' END"""
    )
    return (
        snapshots.join(current_state, keys.business, "left")
        .withColumn("_hash_before", F.coalesce(previous_hash, "current.row_hash"))
        .withColumn("change_type", change_type)
        .drop("_hash_before")
    )


def detect_changes(
    snapshots: DataFrame, dimension: DataFrame, keys: DimensionKeys = TRACK_KEYS
) -> DataFrame:
    """Return the snapshots that differ from the dimension. Those not marked ``is_stale`` are the versions to insert.

    A key's stale snapshots all sort first, so the row after an inserted version is always inserted too.
    """
    window = Window.partitionBy(keys.business).orderBy(EFFECTIVE_START)
    changes = (
        classify_changes(snapshots, dimension, keys)
        .filter("change_type != 'unchanged'")
        .withColumn("is_stale", F.expr("change_type = 'stale'"))
        .withColumns(
            {
                END: F.lead(EFFECTIVE_START).over(window),
                "_added": F.expr("count_if(NOT is_stale)").over(window),
            }
        )
    )
    version_cols = {
        CURRENT_FLAG: F.isnull(END),
        VERSION_NUMBER: version_number("coalesce(last_version, 0) + _added"),
    }
    return changes.withColumns(version_cols).drop(
        "current", "last_version", "change_type", "_added"
    )


def close_versions(
    current: DataFrame,
    inserts: DataFrame,
    run_time: datetime,
    keys: DimensionKeys = TRACK_KEYS,
) -> DataFrame:
    """Return all ``current`` rows, expiring those whose key has new versions at the earliest new version's start."""
    successors = inserts.groupBy(keys.business).agg(
        F.min(EFFECTIVE_START).alias("_succeeded_at")
    )
    expiry_cols = {
        END: F.coalesce("_succeeded_at", END),
        CURRENT_FLAG: F.isnull("_succeeded_at"),
        "updated_at": F.nvl2(
            "_succeeded_at", timestamp_ntz_lit(run_time), "updated_at"
        ),
    }
    return (
        current.join(successors, keys.business, "left")
        .withColumns(expiry_cols)
        .drop("_succeeded_at")
    )


def with_audit_timestamps(versions: DataFrame, run_time: datetime) -> DataFrame:
    """Set ``created_at`` and ``updated_at`` to ``run_time`` on new versions."""
    return versions.withColumns(
        {
            "created_at": timestamp_ntz_lit(run_time),
            "updated_at": timestamp_ntz_lit(run_time),
        }
    )
