"""Point-in-time queries on an SCD Type 2 dimension.

These functions do not assume a consistent history. If a key has multiple current rows or overlapping intervals,
the row with the latest effective start takes precedence, with ties broken by the greatest surrogate key.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackledger.functions.times import microseconds_sql
from trackledger.model import (
    END,
    CURRENT_FLAG,
    EFFECTIVE_START,
    TRACK_KEYS,
    DimensionKeys,
)
from trackledger.operators.ordering import (
    KeyedWindow,
    apply_with_skew_handling,
    with_lag_and_lead,
)
from trackledger.operators.ranking import newest
from trackledger.sources.scratch import materialize

# Enough bits to represent years 1 to 9999 in microseconds.
_TIME_BITS = 59


def history_window(keys: DimensionKeys = TRACK_KEYS) -> KeyedWindow:
    """Return a window partitioned by business key and ordered by effective start, then surrogate key."""
    return KeyedWindow([keys.business], [EFFECTIVE_START, keys.surrogate])


def is_effective_at(timestamp: Column) -> Column:
    """Return whether a row's validity interval contains ``timestamp``."""
    return (F.col(EFFECTIVE_START) <= timestamp) & (
        F.isnull(END) | (F.col(END) > timestamp)
    )


def get_current_rows(
    dimension_df: DataFrame, keys: DimensionKeys = TRACK_KEYS
) -> DataFrame:
    """Return the latest row flagged as current for each key that has one."""
    return newest(
        dimension_df.filter(CURRENT_FLAG),
        [keys.business],
        [EFFECTIVE_START, keys.surrogate],
    )


def get_rows_as_of(
    dimension_df: DataFrame, timestamp: Column, keys: DimensionKeys = TRACK_KEYS
) -> DataFrame:
    """Return the latest row effective at ``timestamp`` for each key."""
    return newest(
        dimension_df.filter(is_effective_at(timestamp)),
        [keys.business],
        [EFFECTIVE_START, keys.surrogate],
    )


def join_as_of(
    facts_df: DataFrame,
    time_col: str,
    fact_id_col: str,
    dimension_df: DataFrame,
    columns: Sequence[str] = (),
    keys: DimensionKeys = TRACK_KEYS,
) -> DataFrame:
    """As-of join each fact to the dimension row effective for its business key at its timestamp.

    Adds ``version``, a struct of the surrogate key and ``columns`` (null if no row matches), and
    ``first_start``, the key's earliest effective start (null if the key is not in the dimension).

    Facts and versions are sorted together and each fact takes the latest preceding version. This costs a
    sort, whereas a range join would compare every fact with every version of its key.
    """
    key_col = keys.business
    keyed_facts_df = facts_df.filter(F.isnotnull(key_col))
    intervals_df = dimension_df.filter(
        f"{END} IS NULL OR {END} > {EFFECTIVE_START}"
    ).select(
        key_col,
        EFFECTIVE_START,
        END,
        keys.surrogate,
        F.struct(EFFECTIVE_START, keys.surrogate, END, *columns).alias("version"),
    )
    events_df = keyed_facts_df.withColumns(
        {"_at": F.col(time_col), "_is_fact": F.lit(True)}
    )
    for dimension_events_df in (
        dimension_df.groupBy(key_col).agg(F.min(EFFECTIVE_START).alias("first_start")),
        intervals_df.selectExpr(
            key_col, keys.surrogate, f"{EFFECTIVE_START} AS _at", "version AS started"
        ),
        _get_fallback_versions(intervals_df, keys).withColumnRenamed(
            "version", "uncovered"
        ),
    ):
        events_df = events_df.unionByName(dimension_events_df, allowMissingColumns=True)

    def forward_fill(split_df: DataFrame, window: KeyedWindow) -> DataFrame:
        timestamped_df = split_df.withColumn(
            "uncovered",
            F.expr("IF(uncovered IS NULL, NULL, struct(_at, uncovered AS version))"),
        )
        return window.scan(
            timestamped_df, highest=["first_start", "started", "uncovered"]
        ).filter("_is_fact")

    # Nulls sort first, so a key's first_start row leads, and versions precede facts with the same timestamp.
    window = KeyedWindow([key_col], ["_at", "_is_fact", fact_id_col, keys.surrogate])
    filled_df = apply_with_skew_handling(
        events_df,
        window,
        forward_fill,
        source=keyed_facts_df.select(key_col).union(dimension_df.select(key_col)),
    )
    unexpired_exprs = (
        f"IF({version_col}.{END} <= {time_col}, NULL, {version_col})"
        for version_col in ("highest_started", "highest_uncovered.version")
    )
    return filled_df.selectExpr(
        *facts_df.columns,
        f"coalesce({', '.join(unexpired_exprs)}) AS version",
        "highest_first_start AS first_start",
    ).unionByName(facts_df.filter(F.isnull(key_col)), allowMissingColumns=True)


def _get_fallback_versions(intervals_df: DataFrame, keys: DimensionKeys) -> DataFrame:
    """For each interval end ``_at``, return the ``version`` that takes effect if the latest row has expired.

    Only a row that ends after its successor can become effective again. A consistent history has none.
    """
    key_col = keys.business
    enclosing_df = materialize(
        with_lag_and_lead(intervals_df, history_window(keys), following=[END])
        .filter(
            f"following.{END} IS NOT NULL AND ({END} IS NULL OR {END} > following.{END})"
        )
        .select(key_col, EFFECTIVE_START, END, "version")
    )
    end_times_df = (
        intervals_df.join(enclosing_df, key_col, "left_semi")
        .selectExpr(key_col, f"{END} AS _at")
        .dropna()
        .distinct()
    )
    return _get_max_covering_version(end_times_df, enclosing_df, key_col)


def _get_max_covering_version(
    timestamps_df: DataFrame, intervals_df: DataFrame, key_col: str
) -> DataFrame:
    """For each key and timestamp ``_at``, return the greatest ``version`` whose interval contains it.

    Time is bucketed into cells at every power-of-two size in microseconds. An interval decomposes into at most two
    cells per size and a timestamp falls in one, so an equi-join works however many of a key's intervals overlap.
    """
    level = F.explode(F.sequence(F.lit(0), F.lit(_TIME_BITS)))
    bounds = {
        "first": F.expr(f"-shiftright(-{_ticks_sql(EFFECTIVE_START)}, level)"),
        "past": F.expr(
            f"shiftright(coalesce({_ticks_sql(END)}, {1 << _TIME_BITS}), level)"
        ),
    }
    cells_df = (
        newest(intervals_df, [key_col, EFFECTIVE_START, END], ["version"])
        .withColumn("level", level)
        .withColumns(bounds)
        .selectExpr(
            "*", "stack(2, first, first % 2, past - 1, past % 2) AS (cell, is_odd)"
        )
        .filter("first < past AND is_odd = 1")
    )
    join_keys = [key_col, "level", "cell"]
    probes_df = timestamps_df.withColumn("level", level).withColumn(
        "cell", F.expr(f"shiftright({_ticks_sql('_at')}, level)")
    )
    matched_df = probes_df.join(newest(cells_df, join_keys, ["version"]), join_keys)
    return matched_df.groupBy(key_col, "_at").agg(F.max("version").alias("version"))


def _ticks_sql(time_col: str) -> str:
    return microseconds_sql(time_col, since=datetime.min)
