"""Shared helpers for corpus operators: tokenization, document keys, and intermediate columns and tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackledger.sources.scratch import Scratch

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Composite key used to identify and order documents; see ``document_key``.
DOCUMENT_KEY_COLS = ["doc", "variant"]

_NULL_ID_SENTINEL = -(2**63)
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def text_or_empty(text_col: str) -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(text_col), F.lit(""))


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating or copying ``value`` once per row rather than once per array element."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def document_key(id_col: str, *content_cols: Column) -> dict[str, Column]:
    """Build a non-null key from the integer id (nulls sort first) and a content hash to distinguish duplicate ids."""
    return {
        "doc": F.coalesce(F.col(id_col).cast("bigint"), F.lit(_NULL_ID_SENTINEL)),
        "variant": F.hash(*content_cols),
    }


def restore_doc_id(doc_col: str) -> Column:
    """Recover the original nullable id from the ``doc`` column built by ``document_key``."""
    return F.nullif(F.col(doc_col), F.lit(_NULL_ID_SENTINEL))


def project(rows: DataFrame, **columns: Column) -> DataFrame:
    return rows.select(*(column.alias(name) for name, column in columns.items()))


def pack_row(rows: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions, and add ``columns`` alongside it."""
    return project(rows, row=F.struct("*"), **columns)


def unpack_row(rows: DataFrame, *col_names: str, **columns: Column) -> DataFrame:
    """Restore the columns nested by ``pack_row`` and append the given columns, replacing any of the same name."""
    added_cols = {name: F.col(name) for name in col_names} | columns
    replaced_names = {name.lower() for name in added_cols}
    passthrough_cols = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in replaced_names
    ]
    projected_df = project(rows, row=F.col("row"), **added_cols)
    return projected_df.select(
        *(projected_df["row"][name].alias(name) for name in passthrough_cols),
        *added_cols,
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def configured(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Override session settings for the duration of a ``with`` block."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


class Workspace(Scratch):
    """Shared scratch storage for a job with several large steps.

    Once a step is materialized, its shuffle files are no longer needed. They are deleted immediately, so peak disk
    usage is determined by the largest step rather than the sum of all steps.
    """

    def keep(self, rows: DataFrame) -> DataFrame:
        with configured(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
            return super().keep(rows)

    def keep_apart(
        self, rows: DataFrame, flag_col: str
    ) -> tuple[DataFrame | None, DataFrame | None]:
        with configured(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
            return super().keep_apart(rows, flag_col)


def store(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` for the lifetime of the application. Use this for results returned to the caller."""
    return Workspace(rows.sparkSession).keep(rows)
