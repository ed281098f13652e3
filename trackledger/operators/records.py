"""Flatten JSON or typed track records into dimension attributes and validate them.

Both inputs produce the same columns: the attributes, ``row_hash``, ``bad_casts`` (a flag per attribute, set when
its value could not be cast to the target type) and ``fault``. ``fault`` is null for a valid record, and
otherwise holds the ``reason`` and ``attribute`` of the first failed check.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackledger.functions.hashing import row_hash
from trackledger.functions.json_values import cast_text_sql, evaluate_once
from trackledger.functions.text import longer_than_sql
from trackledger.functions.times import release_date_sql
from trackledger.model import ATTRIBUTES, MAX_LISTED_ARTISTS, TRACKED_COLUMNS, Attribute
from trackledger.operators.members import field_sql, with_json_members
from trackledger.operators.spreading import repartition_if_few_files
from trackledger.tables import ATTRIBUTE_LIMITS, RECORD_FIELDS


def flatten_payloads(
    rows: DataFrame,
    payload: str = "raw_track_data",
    extra: Sequence[Attribute] = (),
    tracked: Sequence[str] = TRACKED_COLUMNS,
    listed_artists: int = MAX_LISTED_ARTISTS,
    limits: Mapping[str, int] = ATTRIBUTE_LIMITS,
    lenient: Collection[str] = (),
) -> DataFrame:
    """Parse the JSON in ``payload`` into attribute columns. ``extra`` attributes are read but never set ``fault``.

    Cast failures in ``lenient`` attributes do not set ``fault`` either.
    """
    paths_by_attribute = {
        attribute: _get_field_paths(attribute, listed_artists)
        for attribute in (*ATTRIBUTES, *extra)
    }
    paths = list(
        dict.fromkeys(
            path
            for attribute_paths in paths_by_attribute.values()
            for path in attribute_paths
        )
    )
    value_exprs, bad_casts = {}, {}
    for attribute, attribute_paths in paths_by_attribute.items():
        sql_type = "string" if _is_list(attribute) else attribute.type
        cast_exprs = {
            i: cast_text_sql(f"_scalar{i}", sql_type)
            for i in map(paths.index, attribute_paths)
        }
        value_exprs[attribute.name] = _build_attribute_sql(
            attribute, list(cast_exprs.values())
        )
        bad_casts[attribute.name] = " OR ".join(
            f"(_given{i} AND {expr} IS NULL)" for i, expr in cast_exprs.items()
        )
    parsed_df = with_json_members(repartition_if_few_files(rows), payload, paths)
    flattened_df = _validate_records(
        parsed_df, rows.columns, value_exprs, bad_casts, limits, lenient
    )
    return flattened_df.withColumn("row_hash", row_hash(tracked))


def with_track_id(rows: DataFrame, payload: str = "raw_track_data") -> DataFrame:
    """Add only ``track_id``, which is cheaper than flattening the whole payload."""
    return with_json_members(
        repartition_if_few_files(rows), payload, ["id"]
    ).selectExpr(*rows.columns, "_scalar0 AS track_id")


def flatten_records(
    records_df: DataFrame,
    tracked: Sequence[str] = TRACKED_COLUMNS,
    listed_artists: int = MAX_LISTED_ARTISTS,
) -> DataFrame:
    """Replace the fields of typed records with attribute columns. Only the release date can fail to cast here."""
    value_exprs, bad_casts = {}, {}
    for attribute in ATTRIBUTES:
        if attribute.type == "date":
            value_exprs[attribute.name] = "_release_date"
            bad_casts[attribute.name] = (
                f"_release_date IS NULL AND {attribute.member} IS NOT NULL"
            )
        else:
            value_exprs[attribute.name] = _build_attribute_sql(
                attribute,
                list(map(field_sql, _get_field_paths(attribute, listed_artists))),
            )
            bad_casts[attribute.name] = "false"
    parsed_df = records_df.withColumn(
        "_release_date", F.expr(release_date_sql("album.release_date"))
    )
    flattened_df = _validate_records(
        parsed_df,
        [name for name in records_df.columns if name not in RECORD_FIELDS],
        value_exprs,
        bad_casts,
    )
    return flattened_df.withColumn("row_hash", row_hash(tracked))


def filter_valid_records(flattened_df: DataFrame) -> DataFrame:
    """Return the records that passed validation."""
    return flattened_df.filter("fault IS NULL").drop("fault", "bad_casts")


def get_rejected_records(flattened_df: DataFrame) -> DataFrame:
    """Return the staged records that failed validation, in the quarantine table's schema."""
    return flattened_df.filter("fault IS NOT NULL").select(
        "file_path", "loaded_at", "raw_track_data", "fault.*"
    )


def record_to_json() -> Column:
    """Serialize a typed record as a JSON object for landing, including null fields."""
    return F.to_json(F.struct(*RECORD_FIELDS), {"ignoreNullFields": "false"})


def _is_list(attribute: Attribute) -> bool:
    return "{}" in attribute.member


def _get_field_paths(attribute: Attribute, listed_artists: int) -> list[str]:
    return [
        attribute.member.format(index)
        for index in range(listed_artists if _is_list(attribute) else 1)
    ]


def _build_attribute_sql(attribute: Attribute, value_exprs: Sequence[str]) -> str:
    """Build an attribute's SQL, dropping nulls from lists. Unlike ``array_compact``, this supports codegen."""
    if not _is_list(attribute):
        return value_exprs[0]
    return f"concat({', '.join(f'IF({expr} IS NULL, array(), array({expr}))' for expr in value_exprs)})"


def _validate_records(
    rows: DataFrame,
    passthrough_cols: Sequence[str],
    value_exprs: Mapping[str, str],
    bad_casts: Mapping[str, str],
    limits: Mapping[str, int] = ATTRIBUTE_LIMITS,
    lenient: Collection[str] = (),
) -> DataFrame:
    flags_sql = ", ".join(
        f"{condition} AS {name}" for name, condition in bad_casts.items()
    )
    attribute_exprs = (f"{sql} AS {name}" for name, sql in value_exprs.items())
    flattened_df = rows.selectExpr(
        *passthrough_cols, *attribute_exprs, f"struct({flags_sql}) AS bad_casts"
    )
    checks = [
        ("track_id IS NULL", "missing_id", "track_id"),
        *(
            (f"bad_casts.{a.name}", "bad_cast", a.name)
            for a in ATTRIBUTES
            if a.name not in lenient
        ),
        *(
            (longer_than_sql(a.name, limits[a.name]), "too_long", a.name)
            for a in ATTRIBUTES
            if a.limit
        ),
    ]
    when_clauses = " ".join(
        f"WHEN {condition} THEN struct('{reason}' AS reason, '{name}' AS attribute)"
        for condition, reason, name in checks
    )
    return flattened_df.withColumn("fault", evaluate_once(f"CASE {when_clauses} END"))
