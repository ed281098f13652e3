"""Test the pipeline end to end on a synthetic corpus that exercises every stage."""

from collections import Counter

import corpus_pipeline
from tests.llm.corpus import (
    generate_text,
    create_partitioned_df,
    add_conflicting_columns,
)

DOCS_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
BENCHMARK_TEXT = generate_text("item", lines=1)


def write_corpus(spark, corpus_dir, rows):
    add_conflicting_columns(
        create_partitioned_df(spark, rows, DOCS_SCHEMA), "kept", "key"
    ).write.parquet(f"{corpus_dir}/documents.parquet")
    create_partitioned_df(
        spark, [(0, BENCHMARK_TEXT)], "item_id bigint, text string"
    ).write.parquet(f"{corpus_dir}/benchmark.parquet")
    return str(corpus_dir)


def test_applies_every_stage_and_preserves_mix_order_in_shards(
    spark, tmp_path, monkeypatch
):
    clean_rows = [
        (
            doc_id,
            generate_text(doc_id, lines=20),
            "en",
            "a" if doc_id < 10 else None,
            None,
        )
        for doc_id in range(70)
    ]
    rejected_texts = [
        None,
        "",
        "Too short.",
        generate_text(100).replace(" ", "### "),
        clean_rows[0][1],
        clean_rows[1][1].replace(" ", "  "),
    ]
    rejected_texts += [f"{generate_text(101)} {BENCHMARK_TEXT}"]
    rows = [
        *clean_rows,
        clean_rows[2],
        *((100 + n, text, None, "a", 0) for n, text in enumerate(rejected_texts)),
    ]
    stage_outputs = []
    original_store = corpus_pipeline.store
    monkeypatch.setattr(
        corpus_pipeline,
        "store",
        lambda df: stage_outputs.append(original_store(df)) or stage_outputs[-1],
    )
    sharded_rows = (
        corpus_pipeline.run_pipeline(spark, write_corpus(spark, tmp_path, rows))
        .orderBy("shard", "slot")
        .collect()
    )

    ids_by_stage = [
        sorted(row.doc_id for row in df.collect()) for df in stage_outputs[:3]
    ]
    assert ids_by_stage == [
        sorted([*range(70), 2, 104, 105, 106]),
        [*range(70), 106],
        [*range(70)],
    ]
    assert all(df.columns == stage_outputs[0].columns for df in stage_outputs[:4])
    assert Counter(row.source for row in sharded_rows) == {"a": 30, None: 40}
    mixed_rows = (
        stage_outputs[3].orderBy("_metadata.file_name", "_metadata.row_index").collect()
    )
    assert [row.doc_id for row in sharded_rows] == [row.doc_id for row in mixed_rows]
    assert {row.shard for row in sharded_rows} == set(range(40))


def test_empty_corpus_produces_no_shards(spark, tmp_path):
    assert (
        corpus_pipeline.run_pipeline(spark, write_corpus(spark, tmp_path, [])).collect()
        == []
    )
