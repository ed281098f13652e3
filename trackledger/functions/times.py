"""Date and time helpers. All timestamps are naive UTC and independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_RELEASE_DATE_PATTERN = r"^(?!0000)[0-9]{4}(-[0-9]{2}){0,2}\z"


def utc_now() -> datetime:
    """Return the current time as a naive UTC datetime, matching how tables store timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_ntz_lit(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal; ``lit`` would interpret the value in the system time zone."""
    if timestamp.tzinfo:
        timestamp = timestamp.astimezone(UTC).replace(tzinfo=None)
    return F.expr(f"TIMESTAMP_NTZ '{timestamp.isoformat()}'")


def seconds_between(start: str, end: str) -> Column:
    """Return the exact number of seconds from ``start`` to ``end`` as a decimal with scale 6."""
    return F.expr(f"CAST({end} - {start} AS DECIMAL(18, 6))")


def microseconds_sql(timestamp_expr: str, since: datetime) -> str:
    """Build SQL for the microseconds elapsed from ``since`` to ``timestamp_expr``."""
    return f"bigint(CAST({timestamp_expr} - TIMESTAMP_NTZ '{since.isoformat()}' AS DECIMAL(18, 6)) * 1000000)"


def release_date_sql(text_expr: str) -> str:
    """Build SQL that parses ``yyyy``, ``yyyy-mm`` or ``yyyy-mm-dd`` to the period's first day, or null if invalid."""
    return f"IF({text_expr} RLIKE r'{_RELEASE_DATE_PATTERN}', try_cast({text_expr} AS DATE), NULL)"
