"""Test SimHash grouping against brute-force pairwise fingerprint comparison, using synthetic text."""

import re

import numpy as np
import pytest
import xxhash

from tests.llm.corpus import (
    DOCS_SCHEMA,
    brute_force_components,
    generate_text,
    create_partitioned_df,
    add_conflicting_columns,
)
from trackledger.llm.arrays import label_components
from trackledger.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    find_near_duplicate_groups,
    simhash,
)
from trackledger.llm.vantage_tree import VantageTree, iter_close_pairs


def plain_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def generate_clustered_points(count):
    """Generate random 64-bit points, near neighbours by Hamming distance, and one dense cluster."""
    rng = np.random.default_rng(3)
    points = rng.integers(0, 2**64, count, np.uint64)
    bit_masks = np.uint64(1) << rng.integers(0, 64, (3, count), np.uint64)
    dense_cluster = points[0] ^ rng.integers(0, 1 << 14, count // 2, np.uint64)
    return np.unique(
        np.concatenate(
            [
                points,
                points ^ bit_masks[0] ^ bit_masks[1],
                (points ^ bit_masks.sum(axis=0))[::3],
                dense_cluster,
            ]
        )
    )


def brute_force_close_pairs(points, max_distance):
    return np.nonzero(
        np.triu(np.bitwise_count(points[:, None] ^ points) <= max_distance, 1)
    )


@pytest.mark.parametrize(
    "text",
    [
        "",
        " \t\v",
        "One",
        "one TWO",
        "É é\xa0x\x1cy a b a b a b",
        generate_text(1),
        "a b " * 40000,
    ],
)
def test_fingerprint_is_bitwise_majority_of_shingle_hashes(text):
    assert simhash(text.encode()) == plain_simhash(text)


@pytest.mark.parametrize("reach", [0, 2, 5])
def test_vantage_tree_pairs_match_brute_force(reach):
    points = generate_clustered_points(1500)
    actual = {
        pair
        for left, right in iter_close_pairs(points, reach)
        for pair in zip(left.tolist(), right.tolist())
    }
    assert actual == set(
        zip(
            *(
                points[indices].tolist()
                for indices in brute_force_close_pairs(points, reach)
            )
        )
    )


def test_vantage_tree_prunes_most_comparisons():
    points = np.random.default_rng(1).integers(0, 2**64, 20000, np.uint64)
    leaves = VantageTree.grow(points, 2, 256).route(points)
    assert sum(len(leaf) ** 2 for _, leaf in leaves) < 0.1 * len(points) ** 2


def test_overlapping_shards_preserve_connected_components(spark):
    points = generate_clustered_points(1200)
    fingerprints_df = create_partitioned_df(
        spark,
        [(value,) for value in points.view(np.int64).tolist()],
        "fingerprint bigint",
    )
    edges = np.array(
        link_fingerprints(fingerprints_df, 2, shard_points=300).collect()
    ).view(np.uint64)
    actual = label_components(len(points), *np.searchsorted(points, edges.T))
    assert (
        actual == label_components(len(points), *brute_force_close_pairs(points, 2))
    ).all()


def test_connected_components_match_brute_force(spark):
    base_words = generate_text(0, lines=30).split(" ")
    texts = [" ".join(base_words[: len(base_words) - 3 * n]) for n in range(25)] + [
        generate_text(n) for n in range(1, 9)
    ]
    texts += [generate_text(1).upper(), generate_text(2), None, "", "\n"]
    fingerprints = dict(enumerate(map(plain_simhash, texts)))
    component_ids = brute_force_components(
        fingerprints, lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    )
    assert any(
        (fingerprints[doc_id] ^ fingerprints[component_ids[doc_id]]).bit_count() > 2
        for doc_id in component_ids
    )

    actual = find_near_duplicate_groups(
        create_partitioned_df(spark, enumerate(texts)), shard_points=10
    ).collect()
    assert sorted(
        (doc_id, value % 2**64, group) for doc_id, value, group in actual
    ) == [
        (doc_id, fingerprints[doc_id], component_ids[doc_id]) for doc_id in fingerprints
    ]


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    rows = [
        (None, generate_text(1)),
        (4, generate_text(1)),
        (4, generate_text(1)),
        (4, generate_text(2)),
        (5, generate_text(2)),
        (None, generate_text(3)),
    ]
    docs_df = add_conflicting_columns(
        create_partitioned_df(spark, rows), "fingerprint", "doc"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(deduplicated_df.select("text", "doc_id").collect()) == sorted(
        [(generate_text(1), 4), (generate_text(2), 4), (generate_text(3), None)]
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        find_near_duplicate_groups(spark.createDataFrame([], DOCS_SCHEMA)).collect()
        == []
    )
