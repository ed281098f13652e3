"""Build SCD Type 2 history from entity snapshots in a single pass, across any number of runs."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackledger.model import END, CURRENT_FLAG, EFFECTIVE_START, VERSION_NUMBER
from trackledger.operators.ordering import (
    KeyedWindow,
    apply_with_skew_handling,
    split_hot_keys,
)
from trackledger.operators.ranking import newest
from trackledger.sources.scratch import materialize


def version_number(number_sql: str, sql_type: str = "smallint") -> Column:
    """Cast ``number_sql`` to the version column's type, raising on overflow even when ANSI mode is off."""
    return F.expr(
        f"coalesce(try_cast({number_sql} AS {sql_type}), raise_error('a version number exceeds {sql_type}'))"
    )


def build_history(
    df: DataFrame,
    key_cols: Sequence[str],
    time_col: str,
    tracked: Sequence[str],
    tiebreakers: Sequence[str],
    version_type: str = "smallint",
    source: DataFrame | None = None,
) -> DataFrame:
    """Build SCD Type 2 history for any feed: one row per version, with the columns of its first source row.

    Rows with the same key and time are deduplicated, keeping the greatest by ``tiebreakers``. A version starts at a
    key's first row and at each row that differs from the previous one in a ``tracked`` column (null-safe).

    Most keys need one shuffle and one sort. Hot keys (see ``split_hot_keys``, also for ``source``) are first reduced
    to one row per timestamp; any that remain hot are then processed with sliced windows.
    """
    order = KeyedWindow(key_cols, [EFFECTIVE_START])
    to_versions = partial(_build_versions, tracked=tracked, version_type=version_type)
    regular_df, hot_df, _ = split_hot_keys(
        df.withColumnRenamed(time_col, EFFECTIVE_START), key_cols, source
    )
    ranked = KeyedWindow(key_cols, [EFFECTIVE_START, *tiebreakers]).scan(
        regular_df, following=[EFFECTIVE_START]
    )
    history = to_versions(
        ranked.filter(_has_changed_sql("following", [EFFECTIVE_START])).drop(
            "following", "place"
        ),
        order,
    )
    if hot_df is None:
        return history
    return history.unionByName(
        apply_with_skew_handling(
            materialize(newest(hot_df, [*key_cols, EFFECTIVE_START], tiebreakers)),
            order,
            to_versions,
        )
    )


def build_run_history(
    df: DataFrame,
    key_cols: Sequence[str],
    tracked: Sequence[str],
    tiebreakers: Sequence[str],
) -> DataFrame:
    """Like ``build_history``, for a feed timestamped by ``run_at`` with many duplicate keys per run.

    Every key is reduced to one row per run before the shuffle. This bounds the window size, so no key can be hot.
    """
    snapshots = newest(
        df.withColumnRenamed("run_at", EFFECTIVE_START),
        [*key_cols, EFFECTIVE_START],
        tiebreakers,
    )
    return _build_versions(snapshots, KeyedWindow(key_cols, [EFFECTIVE_START]), tracked)


def _build_versions(
    sightings: DataFrame,
    order: KeyedWindow,
    tracked: Sequence[str],
    version_type: str = "smallint",
) -> DataFrame:
    """Build versions from each key's first row and every row where a tracked column changes."""
    changes = (
        order.scan(sightings, previous=tracked)
        .filter(_has_changed_sql("previous", tracked))
        .drop("previous", "place")
    )
    return chain_versions(changes, order, version_type)


def chain_versions(
    changes: DataFrame, order: KeyedWindow, version_type: str = "smallint"
) -> DataFrame:
    """Number each key's versions, end-date each at the next one's start, and leave the last open and current."""
    validity_cols = {
        END: F.expr(f"following.{EFFECTIVE_START}"),
        CURRENT_FLAG: F.expr("following IS NULL"),
        VERSION_NUMBER: version_number("place", version_type),
    }
    return (
        order.scan(changes, following=[EFFECTIVE_START])
        .withColumns(validity_cols)
        .drop("following", "place")
    )


def collapse_unchanged_rows(
    df: DataFrame, order: KeyedWindow, tracked: Sequence[str], last: Sequence[str]
) -> DataFrame:
    """Collapse consecutive rows with equal tracked columns into the first of them (gaps and islands).

    Adds ``stretch_rows``, the island's row count, and ``last``, a struct of the ``last`` columns from its final row.
    Only an island's first and last rows enter the second scan, where they are adjacent.
    """
    boundaries = (
        order.scan(df, previous=tracked, following=tracked)
        .selectExpr(
            *df.columns,
            "place AS _position",
            f"{_has_changed_sql('previous', tracked)} AS _opens",
            f"{_has_changed_sql('following', tracked)} AS _closes",
        )
        .filter("_opens OR _closes")
    )
    lead_cols = ["_position", *last]
    return (
        order.scan(boundaries, following=lead_cols)
        .filter("_opens")
        .withColumn(
            "last", F.expr(f"IF(_closes, struct({', '.join(lead_cols)}), following)")
        )
        .selectExpr(
            *df.columns, "last", "last._position - _position + 1 AS stretch_rows"
        )
    )


def _has_changed_sql(neighbour_col: str, tracked: Sequence[str]) -> str:
    all_equal_sql = " AND ".join(
        f"{neighbour_col}.{name} <=> {name}" for name in tracked
    )
    return f"({neighbour_col} IS NULL OR NOT ({all_equal_sql}))"
