"""Extract multiple fields from a JSON payload in a single pass.

Nearly all payloads match the expected schema, so one streaming parse reads the requested fields as strings, about
twice as fast as building and querying a variant. It cannot handle type mismatches, such as a number in place of an
artist, or distinguish an object from a string that looks like one. Only those payloads fall back to variant parsing.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackledger.functions.json_values import (
    CHECKSUM_FIELD,
    scalar_sql,
    with_json_variant,
    with_json_struct,
)

# Matches a newline-delimited value that may originally have been an object, an array or a floating-point number.
_AMBIGUOUS_VALUE_PATTERN = r'\n([{\[]|-?[0-9]++[.eE][-+.0-9eE]++\n|"-?Infinity)'


def with_json_members(
    df: DataFrame, payload_col: str, paths: Sequence[str]
) -> DataFrame:
    """Add two columns for the n-th JSON path in ``paths``, such as ``album.id`` or ``artists[0].name``.

    ``_given<n>`` is true if the field is present and not null. ``_scalar<n>`` is its text if it is a string, an
    integer or a boolean. A payload that is not exactly one JSON object is treated as having no fields.
    """
    fields_ddl = _fields(paths)
    field_exprs = [field_sql(f"_texts.{path}") for path in paths]
    needs_fallback = rf"_texts IS NULL OR concat_ws('\n', '', {', '.join(field_exprs)}, '') RLIKE r'{_AMBIGUOUS_VALUE_PATTERN}'"
    parsed = with_json_struct(df, payload_col, fields_ddl, "_texts")
    with_fallback = parsed.withColumn(
        "_doubtful", F.expr(f"IF({needs_fallback}, {payload_col}, NULL)")
    )
    resolved = with_json_variant(with_fallback, "_doubtful", "_document").withColumn(
        "_texts",
        F.expr(
            f"coalesce(_texts, try_cast(_document AS STRUCT<{CHECKSUM_FIELD}, {fields_ddl}>))"
        ),
    )
    return resolved.selectExpr(
        *df.columns,
        *(f"{expr} IS NOT NULL AS _given{n}" for n, expr in enumerate(field_exprs)),
        *(
            f"{scalar_sql(f'_document:{paths[n]}', expr)} AS _scalar{n}"
            for n, expr in enumerate(field_exprs)
        ),
    )


def field_sql(path: str) -> str:
    """Convert a path to SQL over structs and arrays, where an out-of-bounds index returns null instead of failing."""
    match = re.fullmatch(r"(.*)\[(\d+)](.*)", path)
    return f"get({field_sql(match[1])}, {match[2]}){match[3]}" if match else path


def _fields(paths: Sequence[str]) -> str:
    """Build the DDL field list for a struct with a string at each of ``paths``."""
    subpaths_by_field: dict[tuple[str, bool], list[str]] = {}
    for path in paths:
        segment, _, subpath = path.partition(".")
        name, bracket, _ = segment.partition("[")
        subpaths_by_field.setdefault((name, bool(bracket)), []).append(subpath)
    fields = []
    for (name, is_array), subpaths in subpaths_by_field.items():
        element_type = f"STRUCT<{_fields(subpaths)}>" if any(subpaths) else "STRING"
        fields.append(
            f"{name}: ARRAY<{element_type}>" if is_array else f"{name}: {element_type}"
        )
    return ", ".join(fields)
