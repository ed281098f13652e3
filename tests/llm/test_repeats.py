"""Test byte-level substring deduplication against a brute-force sliding-window reference, using synthetic text."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    DOCS_SCHEMA,
    generate_text,
    create_partitioned_df,
    add_conflicting_columns,
)
from trackledger.llm import phrases
from trackledger.llm.repeats import find_long_matches, remove_repeats
from trackledger.llm.run_index import RunIndex, build_suffix_array

BYTES_STRATEGY = st.lists(st.sampled_from([0, 1, 255]), min_size=1, max_size=30).map(
    bytes
)


def find_repeated_spans(texts, window_size):
    """For each text in order, yield the maximal byte spans covered by previously seen windows."""
    seen = set()
    for text in texts:
        spans = []
        for start in range(len(text) - window_size + 1):
            if text[start : start + window_size] in seen:
                span_start = (
                    spans.pop()[0] if spans and spans[-1][1] >= start else start
                )
                spans.append((span_start, start + window_size))
            seen.add(text[start : start + window_size])
        yield spans


def remove_spans(text, spans):
    return bytes(
        byte
        for offset, byte in enumerate(text)
        if not any(start <= offset < end for start, end in spans)
    )


@given(BYTES_STRATEGY)
@settings(deadline=None)
def test_suffix_array_is_in_lexicographic_order(text):
    assert list(build_suffix_array(np.array(list(text)))) == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


@given(st.lists(BYTES_STRATEGY, min_size=1, max_size=5))
@settings(deadline=None, max_examples=300)
def test_matching_statistics_point_to_lexicographic_predecessor(texts):
    text = [
        symbol for phrase in texts for symbol in [*(byte + 1 for byte in phrase), 0]
    ]
    suffix_array = sorted(range(len(text)), key=lambda start: text[start:])
    pointers, lengths = RunIndex(texts).matching_statistics()
    for prev_start, start in zip(suffix_array, suffix_array[1:]):
        if text[start]:
            common_prefix = os.path.commonprefix(
                [text[prev_start:], text[start : text.index(0, start)]]
            )
            assert (pointers[start], lengths[start]) == (prev_start, len(common_prefix))


@given(st.lists(BYTES_STRATEGY, max_size=4), st.integers(1, 6), st.integers(0, 8))
@settings(deadline=None, max_examples=300)
def test_each_window_belongs_to_one_phrase_with_content_defined_anchor(
    texts, anchor_bytes, extra_bytes
):
    window_size = anchor_bytes + extra_bytes
    anchor_by_content = {}
    covered_positions = []
    for text_idx, offset, length, anchor, is_periodic in phrases._extract_batch_phrases(
        pa.array(texts), window_size, anchor_bytes
    ).T:
        starts = range(offset, offset + length - window_size + 1)
        windows = {texts[text_idx][start : start + window_size] for start in starts}
        assert all(
            anchor_by_content.setdefault(content, anchor) == anchor
            for content in windows
        )
        assert is_periodic or len(windows) == len(starts)
        covered_positions += [(text_idx, start) for start in starts]
    assert covered_positions == [
        (text_idx, start)
        for text_idx, text in enumerate(texts)
        for start in range(len(text) - window_size + 1)
    ]


def test_run_index_compresses_repetitive_phrases():
    index = RunIndex([f"{i} {generate_text(0)}".encode() for i in range(100)])
    assert index.runs < index.size / 50


@pytest.mark.parametrize("window, index_bytes", [(100, 1 << 18), (12, 60)])
def test_removes_exactly_the_bytes_in_previously_seen_windows(
    spark, window, index_bytes
):
    rng = random.Random(1)
    boilerplate = generate_text("notice", lines=1)
    texts = [
        f"{generate_text(n, 1)} {boilerplate[: rng.randrange(len(boilerplate) + 40)]} {generate_text(-n, 1)}"
        for n in range(1, 30)
    ]
    texts += [
        texts[3],
        "ab" * 400,
        "b" + "ab" * 50,
        "é" * 70,
        "\0" * 130,
        "",
        None,
        "short",
    ]
    texts += [
        "x" * 50,
        "x" * 50,
        "1" + boilerplate.encode()[:99].decode(errors="ignore"),
        generate_text(7, lines=500) + texts[0],
    ]
    doc_ids = rng.sample(range(-50, 50), len(texts))
    actual = (
        remove_repeats(
            create_partitioned_df(spark, zip(doc_ids, texts)), window, index_bytes
        )
        .orderBy("doc_id")
        .collect()
    )

    ordered_texts = [(row.text or "").encode() for row in actual]
    assert len(actual) == len(texts)
    for row, text, spans in zip(
        actual, ordered_texts, find_repeated_spans(ordered_texts, window)
    ):
        assert [tuple(span) for span in row.removed] == spans
        assert len(text) > 5000 or row.kept_bytes == remove_spans(text, spans)
        assert row.kept_text.replace("�", "") == bytes(row.kept_bytes).decode(
            errors="ignore"
        )


def test_matches_reference_first_occurrence(spark):
    docs_df = create_partitioned_df(
        spark, [(5, "..abcdefgh"), (7, "abcdefgh--"), (9, "+abcdefgh")]
    )
    assert sorted(find_long_matches(docs_df, min_bytes=8).collect()) == [
        (7, 0, 8, 5, 2),
        (9, 1, 8, 5, 2),
    ]


def test_sorts_null_ids_first_treats_duplicate_rows_as_one_document_and_preserves_extra_columns(
    spark,
):
    docs_df = add_conflicting_columns(
        create_partitioned_df(
            spark, [(1, "abcdef"), (None, "abcdef"), (2, "uvwxyz"), (2, "uvwxyz")]
        ),
        "doc",
        "Removed",
    )
    result_df = remove_repeats(docs_df, min_bytes=4)
    assert result_df.columns == [
        "doc_id",
        "text",
        "doc",
        "row",
        "a.b c",
        "removed",
        "kept_bytes",
        "kept_text",
    ]
    actual = [
        (row.doc_id, row.kept_text, row.doc)
        for row in result_df.orderBy("doc_id").collect()
    ]
    assert actual == [
        (None, "abcdef", "mine"),
        (1, "", "mine"),
        (2, "uvwxyz", "mine"),
        (2, "uvwxyz", "mine"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(spark.createDataFrame([], DOCS_SCHEMA)).collect() == []
