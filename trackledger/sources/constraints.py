"""Table schemas and constraints, enforced on write because Parquet does not enforce them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackledger.functions.text import longer_than_sql
from trackledger.tables import Table


class SchemaMismatch(ValueError):
    """Raised when the columns or types being written differ from the table's declared schema."""


def enforce_schema(df: DataFrame, table: Table) -> DataFrame:
    """Validate the schema and return ``df`` in table column order. Nulls in required columns fail on evaluation."""
    actual = sorted(df.dtypes)
    expected = sorted(table.columns.items())
    if actual != expected:
        raise SchemaMismatch(
            f"{table.name} lacks {[column for column in expected if column not in actual]} "
            f"and does not declare {[column for column in actual if column not in expected]}"
        )
    return df.selectExpr(
        *(
            (
                f"coalesce({name}, raise_error('{table.name}.{name} is required')) AS {name}"
                if name in table.required
                else name
            )
            for name in table.columns
        )
    )


def enforce_length_limits(df: DataFrame, table: Table) -> DataFrame:
    """Return ``df`` with checks that fail on evaluation if a string exceeds its column's length limit."""
    column_types = dict(df.dtypes)
    return df.withColumns(
        {
            name: F.expr(
                f"IF({longer_than_sql(name, limit)}, raise_error('{table.name}.{name} is too long'), {name})"
            )
            for name, limit in table.limits.items()
            if column_types.get(name) == "string"
        }
    )
