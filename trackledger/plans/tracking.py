"""Per-warehouse change tracking settings and dimension schema, both of which can evolve over time."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession

from trackledger.model import TRACKED_COLUMNS, Attribute
from trackledger.operators.records import flatten_payloads
from trackledger.sources.warehouse import Change, Snapshot, Warehouse
from trackledger.tables import TRACK_DIM

_TRACKED_METADATA_KEY = "tracked_attributes"
_LENIENT_METADATA_KEY = "lenient_attributes"


def tracked_attributes(snapshot: Snapshot) -> Sequence[str]:
    """Return the attributes used to compute the dimension's row hashes."""
    return snapshot.notes.get(_TRACKED_METADATA_KEY, TRACKED_COLUMNS)


def read_tracked_attributes(spark: SparkSession, data_dir: str) -> Sequence[str]:
    """Return the tracked attributes of the warehouse at ``data_dir``, or the defaults for an export."""
    return tracked_attributes(Warehouse(spark, data_dir).snapshot())


def set_tracked_attributes(change: Change, tracked: Sequence[str]) -> None:
    """Set the attributes that all subsequent jobs include in the row hash."""
    change.notes[_TRACKED_METADATA_KEY] = list(tracked)


def lenient_attributes(snapshot: Snapshot) -> Sequence[str]:
    """Return the attributes for which a failed cast yields null instead of rejecting the record."""
    return snapshot.notes.get(_LENIENT_METADATA_KEY, ())


def set_lenient_attributes(change: Change, lenient: Collection[str]) -> None:
    change.notes[_LENIENT_METADATA_KEY] = sorted(lenient)


def flatten_for_dimension(snapshot: Snapshot, staged_df: DataFrame) -> DataFrame:
    """Flatten staged rows using the dimension's tracked attributes, validation rules and current schema.

    A column added through schema evolution is read from the top-level JSON field of the same name.
    """
    columns = snapshot.declared(TRACK_DIM).columns
    limits = snapshot.declared(TRACK_DIM).limits
    added_attributes = [
        Attribute(name, sql_type, name)
        for name, sql_type in columns.items()
        if name not in TRACK_DIM.columns
    ]
    tracked = tracked_attributes(snapshot)
    lenient = lenient_attributes(snapshot)
    return flatten_payloads(
        staged_df,
        extra=added_attributes,
        tracked=tracked,
        limits=limits,
        lenient=lenient,
    )
