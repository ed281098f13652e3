"""Provide the dimension state that a merge needs without scanning closed history.

A merge only needs closed rows to determine whether a track exists and its highest version number (its head). For
nearly every track, the rows flagged as current provide both. The exceptions, orphaned and corrupted tracks, are
stored in the small ``CLOSED_HEADS`` table. A merge never invalidates that table, because the version it inserts is
both current and the highest. After any other change to the dimension, the next merge rebuilds the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackledger.model import CURRENT_FLAG, VERSION_NUMBER
from trackledger.sources.warehouse import Change, Snapshot
from trackledger.tables import TRACK_DIM, Table

CLOSED_HEADS = Table(
    "dimensions", "closed_heads", {"track_id": "string", VERSION_NUMBER: "smallint"}
)

_HEADS_METADATA_KEY = "closed_heads_of"


def refresh_closed_heads(change: Change) -> None:
    """If ``CLOSED_HEADS`` is stale, rebuild it from the tracks whose highest version is not flagged as current."""
    if change.notes.get(_HEADS_METADATA_KEY, "") == change.fingerprint(TRACK_DIM):
        return
    latest_versions = (
        change.read(TRACK_DIM)
        .groupBy("track_id")
        .agg(F.max(F.struct(VERSION_NUMBER, CURRENT_FLAG)).alias("head"))
    )
    change.replace(
        CLOSED_HEADS,
        latest_versions.filter(f"NOT head.{CURRENT_FLAG}").select(
            "track_id", f"head.{VERSION_NUMBER}"
        ),
    )
    mark_closed_heads_fresh(change)


def mark_closed_heads_fresh(change: Change) -> None:
    """Mark ``CLOSED_HEADS`` as up to date by recording the dimension's current fingerprint."""
    change.notes[_HEADS_METADATA_KEY] = change.fingerprint(TRACK_DIM)


def get_head_rows(snapshot: Snapshot) -> DataFrame:
    """Return current rows plus closed heads, equivalent to the full dimension for classifying observations."""
    closed_heads = snapshot.read(CLOSED_HEADS).withColumn(CURRENT_FLAG, F.lit(False))
    return snapshot.read(TRACK_DIM, partitions=["true"]).unionByName(
        closed_heads, allowMissingColumns=True
    )
