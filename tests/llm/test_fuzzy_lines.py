"""Test fuzzy line deduplication against a brute-force pairwise comparison. All lines are synthetic."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import Column, DataFrame

from tests.llm.corpus import (
    DOCS_SCHEMA,
    assert_no_python_udfs,
    brute_force_components,
    generate_sentence,
    create_partitioned_df,
    add_conflicting_columns,
    generate_word,
)
from trackledger.llm import fuzzy_lines
from trackledger.llm.frames import Workspace
from trackledger.llm.fuzzy_lines import SimilarityConfig, remove_fuzzy_lines
from trackledger.llm.minhash import compute_shingle_diffs, compute_signatures
from trackledger.settings import HOT_KEY_ROWS

FOLLOWERS_SCHEMA = "leader bigint, line bigint, family bigint, similar boolean, shingles int, own array<bigint>"


def shingles(line):
    return {line[pos : pos + 5] for pos in range(max(len(line) - 4, 1))}


def variant(line, num_changes, rng):
    words = line.split(" ")
    for pos in rng.sample(range(len(words)), num_changes):
        words[pos] = generate_word(rng)
    return " ".join(words)


def collect_signatures(spark, lines, seeds=1):
    """Return the 96-value MinHash signature of each line for each seed."""
    rows = [
        (seed, line_id, line)
        for seed in range(seeds)
        for line_id, line in enumerate(lines)
    ]
    texts_df = create_partitioned_df(spark, rows, "seed int, number int, text string")
    signatures = compute_signatures(
        texts_df, ["seed", "number"], 5, 96, texts_df["seed"]
    ).collect()
    return np.array(sorted(signatures))[:, 2:].reshape(seeds, len(lines), 96)


@pytest.mark.parametrize("length", [2, 12, 300])
def test_signature_match_rate_approximates_jaccard_similarity(spark, length):
    rng = random.Random(length)
    line = generate_sentence(rng, length)
    edited_line = variant(line, 1 + length // 10, rng)
    match_rates = [
        (left == right).mean()
        for left, right in collect_signatures(spark, [line, edited_line], seeds=200)
    ]
    jaccard = len(shingles(line) & shingles(edited_line)) / len(
        shingles(line) | shingles(edited_line)
    )
    assert sum(match_rates) / len(match_rates) == pytest.approx(jaccard, abs=0.01)


def test_signature_depends_only_on_shingle_set(spark):
    batch_signatures = collect_signatures(
        spark, ["ab", "-" * 3000, generate_sentence(random.Random(0), 200), "ha " * 400]
    )[0]
    assert (
        batch_signatures[[1, 3]] == collect_signatures(spark, ["-" * 5, "ha " * 3])[0]
    ).all()


def test_shingle_diffs_count_distinct_code_point_shingles(spark):
    lines = [
        "ab",
        "abc",
        "😀bcde",
        "😀bcdé😀fg",
        "😁bcdé😀fg",
        "ha " * 3,
        "ha " * 40,
        generate_sentence(random.Random(3), 50),
    ]
    pairs_df = create_partitioned_df(
        spark,
        ((a, b, a, b) for a in lines for b in lines),
        "a string, b string, x string, y string",
    )
    actual = (
        compute_shingle_diffs(pairs_df, "x", "y", 5)
        .selectExpr("a", "b", "shingles", "size(added)", "size(lost)")
        .collect()
    )
    shingle_sets = {line: shingles(line) for line in sorted(lines)}
    assert sorted(actual) == [
        (a, b, len(x), len(x - y), len(y - x))
        for a, x in shingle_sets.items()
        for b, y in shingle_sets.items()
    ]


def test_uses_no_python_udfs_and_restores_spark_conf(spark, jvm_only):
    line = generate_sentence(random.Random(7), 30)
    original_conf = spark.conf.getAll
    result_df = remove_fuzzy_lines(
        create_partitioned_df(spark, enumerate([line, f"{line} 1", f"other\n{line} 2"]))
    )
    assert_no_python_udfs(result_df)
    assert sorted(result_df.select("doc_id", "removed_lines").collect()) == [
        (0, []),
        (1, [0]),
        (2, [1]),
    ]
    assert spark.conf.getAll == original_conf


def test_keeps_first_line_of_each_connected_component(spark):
    rng, lines = random.Random(4), []
    for length in (8, 14, 25, 40):
        base_line = chained_variant = generate_sentence(rng, length)
        for _ in range(15):
            chained_variant = variant(chained_variant, 1, rng)
            lines += [
                base_line,
                variant(base_line, rng.randrange(1, 4), rng),
                chained_variant,
                generate_sentence(rng),
            ]
    long_line = generate_sentence(rng, 5000)
    lines += [
        "",
        "",
        " ",
        " ",
        "ab",
        "ab",
        "abc",
        "😀bcdefgh",
        "😀bcdefghi",
        long_line,
        variant(long_line, 9, rng),
    ]
    rng.shuffle(lines)
    lines_by_doc = {doc_id: lines[doc_id::30] for doc_id in range(30)}

    shingle_sets = {
        (doc_id, pos): shingles(line)
        for doc_id, doc_lines in lines_by_doc.items()
        for pos, line in enumerate(doc_lines)
        if line.strip()
    }
    components = brute_force_components(
        shingle_sets,
        lambda a, b: 5 * len(shingle_sets[a] & shingle_sets[b])
        >= 4 * len(shingle_sets[a] | shingle_sets[b]),
    )
    docs_df = create_partitioned_df(
        spark,
        ((doc_id, "\n".join(doc_lines)) for doc_id, doc_lines in lines_by_doc.items()),
    )
    result_df = remove_fuzzy_lines(docs_df, SimilarityConfig(bands=20, rows=2))
    actual = result_df.orderBy("doc_id").collect()
    assert len(actual) == len(lines_by_doc)
    for row, doc_lines in zip(actual, lines_by_doc.values()):
        expected_removed = [
            pos
            for pos in range(len(doc_lines))
            if components.get((row.doc_id, pos), (row.doc_id, pos)) != (row.doc_id, pos)
        ]
        assert (row.n_lines, row.removed_lines) == (len(doc_lines), expected_removed)
        assert row.kept_text == "\n".join(
            line for pos, line in enumerate(doc_lines) if pos not in expected_removed
        )


def test_large_variant_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(1)
    pair_counts = []
    original_compare = fuzzy_lines._compare
    base_line = generate_sentence(rng, 10)
    lines = [base_line] * 5 + [
        f"{base_line} {rng.getrandbits(4 * rng.randrange(6, 24)):x}"
        for _ in range(1500)
    ]

    def compare_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_compare(pairs_df, *args)

    monkeypatch.setattr(fuzzy_lines, "_compare", compare_spy)
    retained_count = (
        remove_fuzzy_lines(create_partitioned_df(spark, enumerate(lines)))
        .filter("kept_text != ''")
        .count()
    )
    assert 300 < retained_count < 1200 and sum(pair_counts) < 5 * len(lines)


def count_pairs_per_join_key(df):
    """Yield the number of row pairs per equi-join key for every join in the plan, before other predicates apply."""
    spark = df.sparkSession
    jvm_sql = spark._jvm.org.apache.spark.sql
    nodes = [df._jdf.queryExecution().optimizedPlan()]

    def to_list(scala_seq):
        return [scala_seq.apply(i) for i in range(scala_seq.size())]

    def count_rows_by_key(plan, join_keys):
        columns = [
            Column(jvm_sql.classic.ExpressionUtils.column(key))
            for key in to_list(join_keys)
        ]
        input_df = DataFrame(
            jvm_sql.classic.Dataset.ofRows(spark._jsparkSession, plan), spark
        )
        return Counter(input_df.select(columns).collect())

    for node in nodes:
        nodes += to_list(node.children())
        if node.nodeName() == "Join":
            equi_join = jvm_sql.catalyst.planning.ExtractEquiJoinKeys.unapply(
                node
            ).get()
            left_counts, right_counts = count_rows_by_key(
                node.left(), equi_join._2()
            ), count_rows_by_key(node.right(), equi_join._3())
            yield from (count * right_counts[key] for key, count in left_counts.items())


def test_lines_from_common_template_do_not_cause_join_skew(spark, monkeypatch):
    # Every line shares 85 shingles with the leader. Only line 0 adds few enough to be similar to the rest.
    added_shingles = {
        line: [100 * line + n for n in range(14 + line % 3 if line else 1)]
        for line in range(1500)
    }
    followers_df = create_partitioned_df(
        spark,
        (
            (-1, line, line, False, 85 + len(added), added)
            for line, added in added_shingles.items()
        ),
        FOLLOWERS_SCHEMA,
    )
    pair_counts, original_keep = [], Workspace.keep

    def keep_spy(workspace, df):
        pair_counts.extend(count_pairs_per_join_key(df))
        return original_keep(workspace, df)

    monkeypatch.setattr(Workspace, "keep", keep_spy)
    with Workspace(spark) as workspace:
        pairs = workspace.keep(
            fuzzy_lines._find_peer_candidates(
                followers_df, SimilarityConfig(), workspace
            )
        ).collect()
    assert sorted(pairs) == [(0, line) for line in range(1, len(added_shingles))]
    max_pairs = max(pair_counts)
    total_pairs = sum(pair_counts)
    assert max_pairs < len(added_shingles) and total_pairs < 10 * len(added_shingles)


def test_classes_split_across_blocks_yield_exactly_the_pairs_within_bound(
    spark, monkeypatch
):
    monkeypatch.setattr(fuzzy_lines, "_BLOCK_LINES", 4)
    rng, rows = random.Random(5), []
    for line in range(150):
        added_shingles = [100 * line + n for n in range(rng.choice([2, 9, 15]))]
        rows.append(
            (
                -1,
                line,
                rng.choice([line, -2]),
                line % 4 == 0,
                rng.choice([78, 85]) + len(added_shingles),
                added_shingles,
            )
        )
    followers_df = create_partitioned_df(spark, rows, FOLLOWERS_SCHEMA)

    closest = min(
        followers_df.collect(),
        key=lambda row: (9 * len(row.own) - row.shingles, row.line),
    )

    def is_candidate_pair(a, b):
        is_unlinked = a.family != b.family and not (a.similar and b.similar)
        return (
            is_unlinked
            and closest in (a, b)
            and 9 * (len(a.own) + len(b.own)) <= a.shingles + b.shingles
        )

    expected = [
        (a.line, b.line)
        for a, b in combinations(sorted(followers_df.collect()), 2)
        if is_candidate_pair(a, b)
    ]
    with Workspace(spark) as workspace:
        assert (
            sorted(
                fuzzy_lines._find_peer_candidates(
                    followers_df, SimilarityConfig(), workspace
                ).collect()
            )
            == expected
            and expected
        )


def test_similar_lines_with_disjoint_edits_are_connected_by_one_pair_each(spark):
    followers_df = create_partitioned_df(
        spark,
        (
            (-1, line, line, False, 100, [100 * line + k for k in range(8)])
            for line in range(300)
        ),
        FOLLOWERS_SCHEMA,
    )
    with Workspace(spark) as workspace:
        pairs = fuzzy_lines._find_peer_candidates(
            followers_df, SimilarityConfig(), workspace
        ).collect()
    assert sorted(pairs) == [(0, line) for line in range(1, 300)]


@pytest.mark.parametrize("hot_key_rows", [5, 1000])
def test_candidates_preserve_components_of_lines_with_shared_edits(
    spark, monkeypatch, configure, hot_key_rows
):
    monkeypatch.setattr(fuzzy_lines, "_BLOCK_LINES", 2)
    configure({HOT_KEY_ROWS.name: str(hot_key_rows)})
    rng, added_shingles = random.Random(6), {}
    for line in range(300):
        shared_shingles = {
            8 * pos + n
            for pos in rng.sample(range(14), rng.randrange(1, 6))
            for n in range(8)
        }
        added_shingles[line] = shared_shingles | {
            1000 * (line + 1) + n for n in range(rng.choice([1, 7, 12]))
        }
    followers_df = create_partitioned_df(
        spark,
        (
            (-1, line_id, line_id, False, 100, sorted(added))
            for line_id, added in added_shingles.items()
        ),
        FOLLOWERS_SCHEMA,
    )
    with Workspace(spark) as workspace:
        pairs = set(
            fuzzy_lines._find_peer_candidates(
                followers_df, SimilarityConfig(), workspace
            ).collect()
        )

    def is_similar(a, b):
        return 9 * len(added_shingles[a] ^ added_shingles[b]) <= 200

    expected = brute_force_components(added_shingles, is_similar)
    assert (
        brute_force_components(
            added_shingles,
            lambda a, b: (min(a, b), max(a, b)) in pairs and is_similar(a, b),
        )
        == expected
    )
    assert 30 < len(set(expected.values())) < 270


def test_band_overlap_filter_drops_false_positives_before_text_lookup(spark):
    remaining_halves = [
        [3, 4, 5, 6],
        [3, 4, 5, 6],
        [7, 8, 9, 10],
        [7, 8, 9, 10],
        [3, 4, 9, 11],
    ]
    lines_df = create_partitioned_df(
        spark,
        enumerate([1, 2, *halves] for halves in remaining_halves),
        "line bigint, halves array<int>",
    )
    followers_df = create_partitioned_df(
        spark,
        ((0, line, True) for line in range(1, 5)),
        "leader bigint, line bigint, has_peers boolean",
    )
    with Workspace(spark) as workspace:
        assert sorted(
            row.line
            for row in fuzzy_lines._filter_by_band_overlap(
                followers_df, lines_df, workspace
            ).collect()
        ) == [1, 2, 3]


def test_sorts_null_ids_first_treats_duplicates_as_one_document_and_preserves_columns(
    spark,
):
    rows = [(1, "one\ntwo\none"), (None, "two"), (2, "three"), (2, "three"), (3, None)]
    result_df = remove_fuzzy_lines(
        add_conflicting_columns(
            create_partitioned_df(spark, rows), "lines", "kept_text"
        )
    ).orderBy("doc_id")
    assert result_df.select("doc_id", "kept_text", "lines").collect() == [
        (doc_id, text, "mine")
        for doc_id, text in [
            (None, "two"),
            (1, "one"),
            (2, "three"),
            (2, "three"),
            (3, ""),
        ]
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_fuzzy_lines(spark.createDataFrame([], DOCS_SCHEMA)).collect() == []


def test_default_bands_reach_expected_recall_just_above_threshold(spark):
    rng, pairs = random.Random(2), []
    while len(pairs) < 600:
        line = generate_sentence(rng, rng.choice([6, 12, 30, 60]))
        edited_line = variant(line, rng.randrange(1, 6), rng)
        if (
            0.8
            <= len(shingles(line) & shingles(edited_line))
            / len(shingles(line) | shingles(edited_line))
            < 0.82
        ):
            pairs.append(f"{line}\n{edited_line}")
    detected_count = (
        remove_fuzzy_lines(create_partitioned_df(spark, enumerate(pairs)))
        .filter("removed_lines = array(1)")
        .count()
    )
    assert detected_count / len(pairs) == pytest.approx(
        SimilarityConfig().recall(0.81), abs=0.01
    )
