"""Strict JSON parsing and type casting.

Spark's parsers ignore trailing content after the first JSON value. To detect it, the input is wrapped in an array
with a checksum, which ends up at the expected index only if the input was exactly one value.

Spark's casts are also too lenient for a dimension table: they truncate 1.5 to 1, read "yes" as true and serialize
objects to JSON strings. The casts here accept quoted or unquoted integers and booleans, and return null for any
other value that does not match the target type.

The ``variant_expr`` arguments are SQL expressions of type variant, such as ``"document:album.id"``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackledger.functions.times import release_date_sql

# First field of the struct added by ``with_json_struct``; always null in the output.
CHECKSUM_FIELD = "_seal: BIGINT"

# Make ``from_json`` accept only standard JSON and flag records that do not match the schema.
_STRICT_JSON_OPTIONS = "'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'misfit'"

_INTEGER_PATTERN = r"^-?[0-9]+\z"
_WHITESPACE_PATTERN = r"[ \t\r\n]*"
# Variant types of objects, arrays and fractional numbers. Integers over 64 bits are also decimals, but are allowed.
_UNSUPPORTED_TYPE_PATTERN = r"^(OBJECT|ARRAY|DOUBLE|DECIMAL\((?!(19|[23][0-9]),0))"

# From the end of the previous match, skip strings, short integers and punctuation, then capture the next number.
_NEXT_LOSSY_NUMBER_PATTERN = (
    r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+"|-?[0-9]{1,18}+(?![0-9.eE]))*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][-+]?[0-9]++)?)"
)
_FLOAT_PATTERN = r"[:,\[]\s*+-?[0-9]++[.eE][-+.0-9eE]*+\s*+[,}\]]"
_ESCAPE_MARKER = uuid.uuid4().hex


def evaluate_once(expression: str) -> Column:
    """Evaluate ``expression`` once per row, regardless of how many downstream filters reference it.

    The optimizer inlines a regular column's expression into every pushed-down predicate, but cannot inline
    the output of a generator.
    """
    return F.expr(f"explode(array({expression}))")


def with_json_variant(
    df: DataFrame, json_expr: str, output_col: str = "document"
) -> DataFrame:
    """Parse ``json_expr`` into a variant column, which is null unless the input is exactly one JSON value.

    Duplicate keys are valid JSON, so this enables them in the session config; the last value is used.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    wrapped_df = df.withColumn(
        output_col, F.expr(f"try_parse_json({_wrap_with_checksum_sql(json_expr)})")
    )
    is_valid_sql = (
        f"try_variant_get({output_col}, '$[1]', 'bigint') = xxhash64({json_expr})"
    )
    return wrapped_df.withColumn(
        output_col,
        evaluate_once(f"IF({is_valid_sql}, variant_get({output_col}, '$[0]'), NULL)"),
    )


def with_json_struct(
    df: DataFrame, json_expr: str, fields: str, output_col: str
) -> DataFrame:
    """Parse ``json_expr`` into a struct column, which is null unless the input is one object matching ``fields``.

    Parsing takes a single pass, which is faster than looking up many fields in a variant. The checksum is placed
    on both sides of the input so that it cannot pass validation by closing the array and opening another.
    """
    checksum_sql = f"""'{{"_seal":', xxhash64({json_expr}), '}}'"""
    wrapped_sql = f"""concat('{{"row":[', {checksum_sql}, ',', {json_expr}, ',', {checksum_sql}, ']}}')"""
    parsed_sql = f"from_json({wrapped_sql}, 'row ARRAY<STRUCT<{CHECKSUM_FIELD}, {fields}>>, misfit STRING', map({_STRICT_JSON_OPTIONS}))"
    is_valid_sql = f"{output_col}.misfit IS NULL AND {output_col}.row._seal = array(xxhash64({json_expr}), NULL, xxhash64({json_expr}))"
    return df.withColumn(output_col, F.expr(parsed_sql)).withColumn(
        output_col, evaluate_once(f"IF({is_valid_sql}, get({output_col}.row, 1), NULL)")
    )


def is_json(text_expr: str) -> Column:
    """Check whether the text is exactly one JSON value."""
    return F.expr(
        f"get(from_json({_wrap_with_checksum_sql(text_expr)}, 'ARRAY<STRING>', map({_STRICT_JSON_OPTIONS})), 1) <=> string(xxhash64({text_expr}))"
    )


def _wrap_with_checksum_sql(json_expr: str) -> str:
    return f"concat('[', {json_expr}, ',', xxhash64({json_expr}), ']')"


def escape_numbers(json_col: Column) -> Column:
    """Wrap floats and very long integers as marked strings, without changing whether the JSON is valid.

    A variant preserves a number's value but not its formatting, and would serialize 55.0 as the integer 55.
    """
    return F.regexp_replace(
        json_col, _NEXT_LOSSY_NUMBER_PATTERN, f'$1["{_ESCAPE_MARKER}$2"]'
    )


def unescape_numbers(json_col: Column) -> Column:
    """Restore the original number literals wrapped by ``escape_numbers``."""
    return F.regexp_replace(json_col, rf'\["{_ESCAPE_MARKER}([^"]*)"]', "$1")


def may_contain_float(json_col: str) -> Column:
    """Check a JSON object or array for numbers with a decimal point or exponent. False positives are possible."""
    return F.col(json_col).rlike(_FLOAT_PATTERN)


def is_blank(text_expr: str) -> Column:
    """Check whether the text is empty or contains only spaces, tabs and line breaks."""
    return ~_starts_with_brace(text_expr) & F.expr(
        rf"{text_expr} RLIKE r'^{_WHITESPACE_PATTERN}\z'"
    )


def looks_like_json_object(text_expr: str) -> Column:
    """Check whether the text starts like a JSON object, without validating it."""
    return _starts_with_brace(text_expr) | F.expr(
        rf"{text_expr} RLIKE r'^{_WHITESPACE_PATTERN}\{{'"
    )


def _starts_with_brace(text_expr: str) -> Column:
    """Check for a leading brace. This fast path covers most inputs; a regex would decode the entire string."""
    return F.expr(text_expr).startswith("{")


def scalar_sql(variant_expr: str, text_expr: str) -> str:
    """Build SQL returning ``text_expr``, the variant's string form, or null for objects, arrays and floats."""
    return f"IF(schema_of_variant({variant_expr}) RLIKE r'{_UNSUPPORTED_TYPE_PATTERN}', NULL, {text_expr})"


def cast_text_sql(text_expr: str, sql_type: str) -> str:
    """Build SQL that casts a scalar's text to ``string``, ``int``, ``boolean`` or (release) ``date``."""
    return {
        "string": text_expr,
        "int": f"try_cast(regexp_substr({text_expr}, r'{_INTEGER_PATTERN}') AS INT)",
        "boolean": f"CASE {text_expr} WHEN 'true' THEN true WHEN 'false' THEN false END",
        "date": release_date_sql(text_expr),
    }[sql_type]


def cast_variant_sql(variant_expr: str, sql_type: str) -> str:
    """Build SQL that casts a variant to ``sql_type``. Missing values, JSON nulls and type mismatches become null."""
    return cast_text_sql(
        scalar_sql(variant_expr, f"CAST({variant_expr} AS STRING)"), sql_type
    )


def typed(variant_expr: str, sql_type: str) -> Column:
    """Return the ``cast_variant_sql`` expression as a Column."""
    return F.expr(cast_variant_sql(variant_expr, sql_type))


def extract_objects_sql(variant_expr: str, path: str, *field_names: str) -> str:
    """Build SQL that extracts the array at ``path`` as structs with the given fields, each kept as a variant.

    Non-object elements become null, and a non-array value yields an empty array.
    """
    fields = ", ".join(f"{name}: VARIANT" for name in field_names)
    return f"coalesce(try_variant_get({variant_expr}, '$.{path}', 'ARRAY<STRUCT<{fields}>>'), array())"
