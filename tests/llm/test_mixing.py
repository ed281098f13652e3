"""Test source mixing against a sequential reference for token allocation and scheduling. Documents are synthetic."""

import random
from collections import Counter

import pytest

from tests.llm.corpus import (
    assert_no_python_udfs,
    create_partitioned_df,
    add_conflicting_columns,
)
from trackledger.llm.mixing import mix_sources

pytestmark = pytest.mark.usefixtures("jvm_only")

DOCS_SCHEMA = "doc_id bigint, text string, source string"
BLOCK_TOKENS = 16
SOURCE_DOC_COUNTS = {"B": 3, "a": 150, "b": 40, "c": 9, "é": 60, None: 30}
WEIGHTS = dict(zip(SOURCE_DOC_COUNTS, [5, 2, 1, 5, 2, 1]))

_rng = random.Random(0)
ROWS = [
    (doc_id, "w " * _rng.randrange(40), source)
    for doc_id, source in enumerate(Counter(SOURCE_DOC_COUNTS).elements())
]
ROWS += [(-1, None, "a"), (-2, "w " * 900, "b")]


def compute_expected_targets(source_sizes):
    targets, uncapped_weights = {}, dict(WEIGHTS)
    while True:
        tokens_per_weight = (sum(source_sizes.values()) - sum(targets.values())) / sum(
            uncapped_weights.values()
        )
        capped_sources = [
            source
            for source, weight in uncapped_weights.items()
            if tokens_per_weight * weight > 3 * source_sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: tokens_per_weight * weight
                for source, weight in uncapped_weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * source_sizes[source]
            del uncapped_weights[source]


def van_der_corput(index):
    return sum((index >> bit & 1) / 2 ** (bit + 1) for bit in range(index.bit_length()))


@pytest.fixture(scope="module")
def mix(spark):
    return mix_sources(
        create_partitioned_df(spark, ROWS, DOCS_SCHEMA),
        (5, 2, 1),
        block_tokens=BLOCK_TOKENS,
    )


@pytest.fixture(scope="module")
def pieces(mix):
    return mix.pieces().orderBy("slot", "offset").collect()


def test_sources_meet_token_targets_without_exceeding_three_epochs(mix):
    usage = mix.usage().collect()
    source_sizes = Counter()
    sampled_tokens = Counter()
    for row in usage:
        source_sizes[row.source] += row.size
        sampled_tokens[row.source] += row.taken
    targets = compute_expected_targets(source_sizes)
    assert sorted(row[:2] for row in usage) == sorted(
        (doc_id, len((text or "").split())) for doc_id, text, _ in ROWS
    )
    assert sum(targets[source] == 3 * source_sizes[source] for source in targets) == 2
    for row in usage:
        assert row.source_size == source_sizes[
            row.source
        ] and row.target == pytest.approx(targets[row.source])
        assert (
            row.taken <= 3 * row.size
            and abs(sampled_tokens[row.source] - row.target) <= 0.5
        )
    assert_no_python_udfs(mix.usage())


def test_slots_follow_van_der_corput_order_with_equal_block_sizes(pieces):
    source_by_slot, tokens_by_slot = {}, Counter()
    for piece in pieces:
        assert (
            source_by_slot.setdefault(piece.slot, piece.source) == piece.source
            and piece.offset == tokens_by_slot[piece.slot]
        )
        tokens_by_slot[piece.slot] += piece.tokens
    block_sources = sorted(source_by_slot.values(), key=list(SOURCE_DOC_COUNTS).index)
    num_points = 1 << (len(block_sources) - 1).bit_length()
    block_order = [int(van_der_corput(i) * num_points) for i in range(num_points)]
    assert list(source_by_slot.items()) == list(
        enumerate(
            block_sources[block] for block in block_order if block < len(block_sources)
        )
    )
    last_slots = {source: slot for slot, source in source_by_slot.items()}.values()
    assert all(
        tokens == BLOCK_TOKENS
        for slot, tokens in tokens_by_slot.items()
        if slot not in last_slots
    )


def test_returns_whole_documents_in_mix_order(mix, pieces):
    sampled_tokens = Counter()
    for piece in pieces:
        sampled_tokens[piece.doc_id, piece.epoch] += piece.tokens
    rows_by_id = {row[0]: row for row in ROWS}
    assert mix.documents().collect() == [
        rows_by_id[doc_id]
        for (doc_id, _), tokens in sampled_tokens.items()
        if 4 * tokens >= len(rows_by_id[doc_id][1])
    ]


def test_mix_is_independent_of_row_order_and_partitioning(spark, pieces):
    reordered_mix = mix_sources(
        create_partitioned_df(spark, reversed(ROWS), DOCS_SCHEMA, files=5),
        WEIGHTS,
        block_tokens=BLOCK_TOKENS,
    )
    assert reordered_mix.pieces().orderBy("slot", "offset").collect() == pieces


def test_handles_duplicate_rows_null_ids_and_empty_or_unweighted_sources(spark):
    rows = [
        (1, "a b", "x"),
        (1, "a b", "x"),
        (None, "c d", "x"),
        (2, "", "empty"),
        (3, "e f g h i j", "unnamed"),
    ]
    docs_df = add_conflicting_columns(
        create_partitioned_df(spark, rows, DOCS_SCHEMA), "size", "epoch"
    )
    mixed_df = mix_sources(docs_df, {"x": 1, "empty": 9}).documents()
    assert mixed_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in mixed_df.collect()) == {1: 4, None: 2}


def test_empty_input_returns_empty_mix(spark):
    assert (
        mix_sources(spark.createDataFrame([], DOCS_SCHEMA), [1]).usage().collect() == []
    )
