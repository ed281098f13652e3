"""Tests for the physical plan properties that the jobs rely on at scale."""

import pytest
from pyspark.sql import functions as F

from tests.support import values
from trackledger.operators.history import build_history
from trackledger.operators.ordering import KeyedWindow, apply_with_skew_handling
from trackledger.operators.ranking import deduplicate_where
from trackledger.operators.records import flatten_payloads
from trackledger.plans import backfill, catalog, feed_reports, staging
from trackledger.settings import HOT_KEY_ROWS


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain(query):
        query(spark, sample_dir).explain()
        return capsys.readouterr().out

    return explain


def test_attribute_filters_do_not_reparse_payload(plan_of):
    plan = plan_of(staging.classify_staged_changes)
    assert plan.count("from_json(") == plan.count("parseJson(") == 1


def test_merge_pre_aggregates_both_sides_and_shuffles_each_once(plan_of):
    plan = plan_of(staging.classify_staged_changes)
    assert "row_number(), 1, Partial" in plan and "partial_max" in plan
    assert plan.count("Exchange hashpartitioning") == 2


def test_deduplication_prunes_before_shuffle_and_keeps_all_invalid_rows(spark, capsys):
    df = spark.range(600, numPartitions=3).selectExpr(
        "1 AS key", "id % 3 AS value", "id % 2 = 0 AS is_valid"
    )
    deduplicated_df = deduplicate_where(df, ["key"], ["value"], F.col("is_valid"))
    assert values(deduplicated_df.filter("is_valid")) == [(1, 2, True)]
    assert values(deduplicated_df.filter("NOT is_valid")) == values(
        df.filter("NOT is_valid")
    )
    deduplicated_df.explain()
    assert "1, Partial" in capsys.readouterr().out


def test_history_windows_share_one_shuffle(plan_of):
    assert plan_of(backfill.backfill_tracking_all_attributes).count("Exchange") == 1


def test_flattening_uses_no_shuffle_or_python_udf(plan_of):
    plan = plan_of(staging.flatten_staged_tracks)
    assert "Exchange" not in plan and "Python" not in plan


def test_repartitions_before_parsing_only_when_row_groups_are_few_and_large(
    spark, tmp_path, capsys
):
    def count_shuffles(num_rows, num_files):
        path = str(tmp_path / f"{num_rows} in {num_files}")
        payloads_df = spark.range(num_rows, numPartitions=num_files).selectExpr(
            "sha2(string(id), 512) AS raw_track_data"
        )
        payloads_df.write.parquet(path)
        flatten_payloads(spark.read.parquet(path)).explain()
        return capsys.readouterr().out.count("Exchange")

    cores = spark.sparkContext.defaultParallelism
    assert (
        count_shuffles(100, 1),
        count_shuffles(10000, 1),
        count_shuffles(10000, cores),
    ) == (0, cores >= 4, 0)


def test_as_of_predicate_is_pushed_down_to_scan(plan_of, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    assert "LessThanOrEqual(effective_start_timestamp" in plan_of(
        catalog.dimension_as_of
    )


def test_scans_prune_unused_nested_fields(plan_of):
    assert "popularity:int,album:struct<id:string>>" in plan_of(
        feed_reports.weekly_popularity_movers
    )


def test_skew_handling_splits_hot_key_across_tasks_without_changing_results(
    spark, configure
):
    configure({HOT_KEY_ROWS.name: "1000", "spark.sql.shuffle.partitions": "32"})
    df = spark.range(30000).selectExpr(
        "IF(id % 3 = 0, -1, id % 500) AS key", "id", "hash(id) AS value"
    )
    window = KeyedWindow(["key"], ["id"])

    def scan(subset_df, subset_window):
        return subset_window.scan(
            subset_df, previous=["value"], following=["id"], highest=["value"]
        )

    result_df = apply_with_skew_handling(
        df, window, lambda *args: scan(*args).withColumn("task", F.spark_partition_id())
    )
    assert values(result_df.drop("task")) == values(scan(df, window))
    assert max(
        values(result_df.filter("key = -1").groupBy("task").count(), "count")
    ) <= (4000,)


@pytest.mark.parametrize("key", [["sensor"], ["site", "sensor"]])
def test_history_is_unchanged_with_too_many_hot_keys_for_literal_filter(
    spark, configure, key
):
    readings_df = spark.range(6000).selectExpr(
        "id % 2 AS site",
        "IF(id < 5000, id % 150, id) AS sensor",
        "id DIV 400 AS tick",
        "id % 7 > 3 AS status",
        "id",
    )
    expected = values(build_history(readings_df, key, "tick", ["status"], ["id"]))
    configure({HOT_KEY_ROWS.name: "5"})
    assert (
        values(build_history(readings_df, key, "tick", ["status"], ["id"])) == expected
    )
