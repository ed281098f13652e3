"""Deduplicate staged track records and split them by validity."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from trackledger.model import ATTRIBUTE_NAMES
from trackledger.operators.ranking import newest, deduplicate_where
from trackledger.operators.records import get_rejected_records, filter_valid_records
from trackledger.sources.scratch import Scratch


class DedupStrategy(NamedTuple):
    """Deduplication rule: for each ``per`` key, keep the record with the greatest ``by`` values."""

    per: Sequence[str]
    by: Sequence[str]


LATEST_PER_TRACK = DedupStrategy(
    per=["track_id"], by=["loaded_at", "file_path", "raw_track_data"]
)
LATEST_PER_LOAD = DedupStrategy(
    per=["track_id", "loaded_at"], by=["file_path", "raw_track_data"]
)
# An extracted record's JSON text depends on its serialization, so break ties within a run by attribute values.
ONE_PER_RUN = DedupStrategy(per=["track_id", "loaded_at"], by=ATTRIBUTE_NAMES[1:])


def deduplicate_valid_records(
    flattened_df: DataFrame, strategy: DedupStrategy = LATEST_PER_TRACK
) -> DataFrame:
    """Deduplicate valid staged records for a merge, keeping the latest per track by default."""
    return newest(filter_valid_records(flattened_df), *strategy).drop("raw_track_data")


class ValidationSplit(NamedTuple):
    """Materialized validation results: typed valid records (``fit``) and quarantine rows (``unfit``)."""

    fit: DataFrame
    unfit: DataFrame
    fit_count: int
    unfit_count: int


def split_by_validity(
    flattened_df: DataFrame, scratch: Scratch, strategy: DedupStrategy | None = None
) -> ValidationSplit:
    """Materialize the valid records, optionally deduplicated, and all invalid ones, parsing each payload once."""
    is_valid = F.isnull("fault")
    observation = Observation()
    records_df, payload_if_invalid = flattened_df.drop("bad_casts"), F.when(
        ~is_valid, F.col("raw_track_data")
    )
    if strategy:
        # The raw payload dominates row size, so shuffle it for valid records only when it is needed to break ties.
        if "raw_track_data" not in (*strategy.per, *strategy.by):
            records_df = records_df.withColumn("raw_track_data", payload_if_invalid)
        records_df = deduplicate_where(records_df, *strategy, is_valid)
    records_df = records_df.withColumns(
        {"is_valid": is_valid, "raw_track_data": payload_if_invalid}
    )
    observed_df = records_df.observe(
        observation,
        F.count_if("is_valid").alias("fit"),
        F.count("fault").alias("unfit"),
    )
    valid_df, invalid_df = (
        split_df or records_df.drop("is_valid").limit(0)
        for split_df in scratch.keep_apart(observed_df, "is_valid")
    )
    return ValidationSplit(
        valid_df.drop("raw_track_data", "fault"),
        get_rejected_records(invalid_df),
        observation.get["fit"],
        observation.get["unfit"],
    )
