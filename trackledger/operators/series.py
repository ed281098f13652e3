"""Gap filling for daily time series."""

from __future__ import annotations

from pyspark.sql import DataFrame


def fill_missing_days(counts_df: DataFrame, date_col: str) -> DataFrame:
    """Add zero-filled rows for dates missing between the rows of ``counts_df``, which must have one row per date."""
    ranges_df = counts_df.selectExpr(
        "*",
        f"coalesce(date_sub(lead({date_col}) OVER (ORDER BY {date_col}), 1), {date_col}) AS _until",
    )
    return ranges_df.selectExpr(
        "*", f"explode(sequence({date_col}, _until)) AS _day"
    ).selectExpr(
        f"_day AS {date_col}",
        *(
            f"IF(_day = {date_col}, {name}, 0) AS {name}"
            for name in counts_df.columns
            if name != date_col
        ),
    )
