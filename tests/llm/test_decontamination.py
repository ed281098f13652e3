"""Test benchmark leak detection against brute-force alignment. Items and their corrupted copies are synthetic."""

import random

import pytest

from tests.llm.corpus import (
    DOCS_SCHEMA,
    generate_text,
    create_partitioned_df,
    add_conflicting_columns,
)
from trackledger.llm import qgram_filter
from trackledger.llm.decontamination import LeakRule, decontaminate, find_leaks
from trackledger.llm.qgram_filter import (
    NormalizedTexts,
    PassageIndex,
    build_normalization_table,
)

ITEMS_SCHEMA = "item_id bigint, text string"
NORMALIZATION_TABLE = build_normalization_table()


def min_substring_edit_distance(passage, text):
    """Return the minimum edit distance between ``passage`` and any substring of ``text``."""
    costs = [0] * (len(text) + 1)
    for i, passage_char in enumerate(passage, 1):
        prev_costs, costs = costs, [i]
        for j, text_char in enumerate(text):
            costs.append(
                min(
                    prev_costs[j] + (text_char != passage_char),
                    prev_costs[j + 1] + 1,
                    costs[j] + 1,
                )
            )
    return min(costs)


def apply_random_edits(text, num_edits, rng):
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "q", "q" + text[pos]]) + text[pos + 1 :]
    return text


@pytest.mark.parametrize(
    "alphabet, error_rate, hits_at_once",
    [("abcdefgh", 0.08, 1 << 21), ("ab", 0.2, 200), ("abc", 0, 5)],
)
def test_qgram_filter_finds_all_matches_within_edit_budget(
    monkeypatch, alphabet, error_rate, hits_at_once
):
    monkeypatch.setattr(qgram_filter, "_HITS_AT_ONCE", hits_at_once)
    rng = random.Random(2)

    def generate_noise(length):
        return "".join(rng.choices(alphabet, k=length))

    passages = [generate_noise(length) for length in (13, 25, 38, 50, 64)]
    texts = [""] + [
        generate_noise(rng.choice([0, 1, 30]))
        + apply_random_edits(passage, rng.randrange(7), rng)
        + generate_noise(rng.choice([0, 2, 20]))
        for passage in passages * 10
    ]
    index = PassageIndex(
        [
            NormalizedTexts.of([passage], NORMALIZATION_TABLE).symbols
            for passage in passages
        ],
        error_rate,
        q=10,
    )
    actual = {}
    for text, passage, edits, _ in zip(
        *index.search(NormalizedTexts.of(texts, NORMALIZATION_TABLE))
    ):
        actual[text, passage] = min(edits, actual.get((text, passage), edits))

    distances = {
        (t, p): min_substring_edit_distance(passages[p], texts[t])
        for t in range(len(texts))
        for p in range(len(passages))
    }
    expected = {
        (t, p): edits
        for (t, p), edits in distances.items()
        if edits <= len(passages[p]) * error_rate
    }
    assert actual == expected and expected


@pytest.mark.parametrize("block_chars", [4_000_000, 500])
def test_finds_copied_reformatted_edited_and_partial_items(spark, block_chars):
    first_item = generate_text("first", lines=2)
    second_item = generate_text("second", lines=2)
    items_df = create_partitioned_df(
        spark,
        [
            (1, first_item),
            (1, first_item),
            (2, second_item),
            (3, "of the"),
            (4, None),
            (5, ""),
        ],
        ITEMS_SCHEMA,
    )
    texts = {
        10: f"{generate_text(1)} {first_item} {generate_text(2)}",
        11: second_item.upper().replace(" ", " \n ").replace(".", "!!"),
        12: generate_text(3, lines=400)
        + apply_random_edits(first_item, 15, random.Random(0)),
        13: f"{second_item[60:230]} {generate_text(4)} {first_item}",
        14: f"{generate_text(5)} {first_item[:50]}",
        15: None,
        16: "",
    }
    leaks = find_leaks(
        create_partitioned_df(spark, texts.items()),
        items_df,
        LeakRule(block_chars=block_chars),
    ).collect()
    assert sorted(leak[:2] for leak in leaks) == [
        (10, 1),
        (11, 2),
        (12, 1),
        (13, 1),
        (13, 2),
    ]
    exact_match = next(leak for leak in leaks if leak.doc_id == 10)
    assert (
        exact_match.edits == 0
        and texts[10][exact_match.end - 60 : exact_match.end] in first_item
    )


def test_finds_verbatim_excerpt_at_any_offset(spark):
    letters = "".join(filter(str.isalpha, generate_text("excerpts", lines=8)))
    items = {1: letters[:159], 2: letters[200:600]}
    excerpts = [
        (item_id, item[start : start + 80])
        for item_id, item in items.items()
        for start in range(len(item) - 79)
    ]
    docs_df = create_partitioned_df(
        spark,
        (
            (doc_id, f"000 {excerpt} 000")
            for doc_id, (_, excerpt) in enumerate(excerpts)
        ),
    )
    leaks = find_leaks(
        docs_df, create_partitioned_df(spark, items.items(), ITEMS_SCHEMA)
    ).collect()
    assert sorted(leaks) == [
        (doc_id, item_id, 0, 80, 84) for doc_id, (item_id, _) in enumerate(excerpts)
    ]


def test_longer_passage_gets_full_edit_budget_when_edits_are_clustered(spark):
    item = "".join(filter(str.isalpha, generate_text("crowded", lines=4)))[:300]
    edited_excerpt = "".join(
        "0" if pos in range(30, 70, 5) else letter
        for pos, letter in enumerate(item[25:125])
    )
    leaks = find_leaks(
        create_partitioned_df(spark, [(1, edited_excerpt)]),
        create_partitioned_df(spark, [(1, item), (2, item[25:125])], ITEMS_SCHEMA),
    ).collect()
    assert sorted(leaks) == [(1, 1, 8, 100, 100), (1, 2, 8, 100, 100)]


@pytest.mark.parametrize(
    "alphabet, error_rate, at_once",
    [("abcdefgh", 0.15, 1 << 21), ("ab", 0.2, 7), ("abc", 0, 5)],
)
def test_sliding_window_matches_brute_force_alignment(
    monkeypatch, alphabet, error_rate, at_once
):
    for name in ("_HITS_AT_ONCE", "_CELLS_AT_ONCE", "_PLACES_AT_ONCE"):
        monkeypatch.setattr(qgram_filter, name, at_once)
    rng = random.Random(3)
    items = ["".join(rng.choices(alphabet, k=length)) for length in (10, 21, 38)]
    texts = [
        apply_random_edits(item[rng.randrange(len(item) // 2) :], rng.randrange(5), rng)
        for item in items * 8
    ]
    index = PassageIndex(
        [NormalizedTexts.of([item], NORMALIZATION_TABLE).symbols for item in items],
        error_rate,
        q=10,
        passage_chars=16,
    )
    actual, expected = {}, {}
    for text, item, edits, _ in zip(
        *index.search(NormalizedTexts.of(texts, NORMALIZATION_TABLE))
    ):
        actual[text, item] = min(edits, actual.get((text, item), edits))

    for i, item in enumerate(items):
        for passage in {
            item,
            *(
                item[start:end]
                for start in range(len(item))
                for end in range(start + 16, len(item) + 1)
            ),
        }:
            for t, text in enumerate(texts):
                if (edits := min_substring_edit_distance(passage, text)) <= len(
                    passage
                ) * error_rate:
                    expected[t, i] = min(edits, expected.get((t, i), edits))
    assert actual == expected and expected


def test_texts_without_shared_qgrams_have_no_matches():
    index = PassageIndex(
        [NormalizedTexts.of([generate_text("item")], NORMALIZATION_TABLE).symbols],
        0.08,
        q=10,
        passage_chars=80,
    )
    for texts in ([""], ["0123456789" * 9]):
        assert (
            len(index.search(NormalizedTexts.of(texts, NORMALIZATION_TABLE)).text) == 0
        )


def test_drops_only_contaminated_rows_regardless_of_id(spark):
    item = generate_text("item", lines=1)
    docs_df = add_conflicting_columns(
        create_partitioned_df(
            spark, [(None, item), (None, "clean"), (1, item), (1, "fine"), (1, "fine")]
        ),
        "item_id",
    )
    clean_df = decontaminate(
        docs_df, create_partitioned_df(spark, [(None, item)], ITEMS_SCHEMA)
    )
    assert clean_df.columns == docs_df.columns
    assert sorted(row.text for row in clean_df.collect()) == ["clean", "fine", "fine"]


def test_empty_corpus_or_benchmark_has_no_leaks(spark):
    assert (
        find_leaks(
            spark.createDataFrame([], DOCS_SCHEMA),
            create_partitioned_df(spark, [(1, generate_text(1))], ITEMS_SCHEMA),
        ).collect()
        == []
    )
    assert (
        decontaminate(
            create_partitioned_df(spark, [(1, generate_text(1))]),
            spark.createDataFrame([], ITEMS_SCHEMA),
        ).count()
        == 1
    )
