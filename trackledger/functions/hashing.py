"""Row hashing for change detection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from trackledger.model import TRACKED_COLUMNS

# Stored hashes depend on this separator; changing it creates a new version of every track.
SEPARATOR = "||"


def row_hash(tracked: Sequence[str] = TRACKED_COLUMNS) -> Column:
    """Return the hex MD5 of the tracked columns. Nulls become empty strings to preserve column positions."""
    values_sql = ", ".join(f"coalesce(CAST({name} AS STRING), '')" for name in tracked)
    return F.expr(f"md5(concat_ws('{SEPARATOR}', {values_sql}))")
