"""Profile the field paths and types in a column of JSON objects."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackledger.functions.json_values import looks_like_json_object, with_json_variant
from trackledger.operators.spreading import repartition_if_few_files

_STRING = r'"(?:[^"\\]++|\\.)*+"'
# Each pattern matches from the end of its last match to the next value to mask, so it never starts inside a string.
_NEXT_TEXT_VALUE = rf'\G((?:[^"]++|{_STRING}\s*+:)*+){_STRING}'
_NEXT_NUMBER = rf'\G((?:[^"0-9-]++|{_STRING})*+)[-+.0-9eE]++'


def profile_json_paths(df: DataFrame, payload_col: str, time_col: str) -> DataFrame:
    """Return ``record_count``, ``first_seen`` and ``last_seen`` per ``member_path`` and ``json_type``, at any depth.

    A path is ``$`` followed by ``.name`` for a field and ``[]`` for an array element. Rows that are not a single JSON
    object are skipped. Payloads are first normalized to a shape by masking all string and numeric values, then
    counted by shape. A feed has far fewer shapes than records, and only the shapes are traversed in Python.
    """

    def extract_path_types(shape: str) -> list[tuple[str, str]]:
        type_names = {
            dict: "object",
            list: "array",
            str: "string",
            int: "number",
            bool: "boolean",
            type(None): "null",
        }
        path_types = set()
        stack = [(f"$.{name}", value) for name, value in json.loads(shape).items()]
        while stack:
            path, value = stack.pop()
            path_types.add(
                (path.encode(errors="replace").decode(), type_names[type(value)])
            )
            if isinstance(value, dict):
                stack.extend((f"{path}.{name}", child) for name, child in value.items())
            elif isinstance(value, list):
                stack.extend((f"{path}[]", element) for element in value)
        return list(path_types)

    path_types_udf = F.udf(
        extract_path_types,
        "array<struct<member_path:string,json_type:string>>",
        useArrow=True,
    )
    objects_df = with_json_variant(
        repartition_if_few_files(df).filter(looks_like_json_object(payload_col)),
        payload_col,
    ).filter("document IS NOT NULL")
    shape = F.regexp_replace(
        F.regexp_replace(payload_col, _NEXT_TEXT_VALUE, '$1""'), _NEXT_NUMBER, "$1 0"
    )
    return (
        objects_df.groupBy(shape.alias("shape"))
        .agg(
            F.count("*").alias("records"),
            F.min(time_col).alias("first"),
            F.max(time_col).alias("last"),
        )
        .select(F.inline(path_types_udf("shape")), "records", "first", "last")
        .groupBy("member_path", "json_type")
        .agg(
            F.sum("records").alias("record_count"),
            F.min("first").alias("first_seen"),
            F.max("last").alias("last_seen"),
        )
    )
