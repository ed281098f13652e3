"""Test quality metrics against a Python reference and the label model against known accuracies, using synthetic text."""

import random
import re
from collections import Counter

import pytest

from tests.llm.corpus import (
    DOCS_SCHEMA,
    assert_no_python_udfs,
    generate_text,
    create_partitioned_df,
    add_conflicting_columns,
)
from trackledger.llm.label_model import (
    ABSTAIN,
    BAD,
    GOOD,
    RuleAccuracy,
    fit_label_model,
)
from trackledger.llm.quality import keep_good_documents, score_quality
from trackledger.llm.queries import quality_verdicts, read_corpus

pytestmark = pytest.mark.usefixtures("jvm_only")

TEXT_CORRUPTIONS = {
    "symbols": lambda text: text.replace(" ", "### "),
    "menu": lambda text: " | ".join(
        word for word in text.replace(".", "").split() if len(word) > 3
    ),
    "shouting": lambda text: text.upper().replace(" ", "!! "),
}


def compute_expected_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + n
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    counts = (
        len(words),
        len("".join(words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
    )
    return (
        *counts,
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def test_base_counts_and_thresholds_match_reference(spark):
    unique_words = [f"w{i}" for i in range(100)]
    texts = [
        None,
        "",
        " \n \n",
        "a",
        "a a a",
        "a a a a",
        "a b c x a b c",
        "ab c d a bc d",
        "x\n\nx\r\nx\n \n \n",
    ]
    texts += [
        "😀é\xa0<b> 100% a|b\v$",
        generate_text(1, lines=900) + generate_text(1, lines=3),
        " ".join(unique_words[:49]),
    ]
    texts += [
        " ".join(unique_words[:50]),
        " ".join(unique_words[:75] + unique_words[:25]),
        " ".join(unique_words[:74] + unique_words[:25]),
    ]
    scored_df = score_quality(create_partitioned_df(spark, enumerate(texts))).documents
    columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    actual = scored_df.orderBy("doc_id").collect()
    assert [tuple(row[name] for name in columns) for row in actual] == [
        compute_expected_counts(text or "") for text in texts
    ]
    assert not any(row.kept and row.base_failed for row in actual)
    assert_no_python_udfs(scored_df)


def test_expectation_maximisation_recovers_accuracies_without_labels():
    true_accuracies = [
        RuleAccuracy(0.99, 0.5),
        RuleAccuracy(0.9, 0.9),
        RuleAccuracy(0.8, 0.7),
        RuleAccuracy(0.95, 0.8),
        RuleAccuracy(0.5, 0.5),
    ]
    rng, pattern_counts = random.Random(0), Counter()
    for _ in range(30000):
        label = GOOD if rng.random() < 0.7 else BAD
        votes = (
            label if rng.random() < accuracy[label == BAD] else -label
            for accuracy in true_accuracies
        )
        pattern_counts[
            tuple(ABSTAIN if rng.random() < 0.2 else vote for vote in votes)
        ] += 1
    model = fit_label_model(pattern_counts, len(true_accuracies))
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert all(
        actual == pytest.approx(expected, abs=0.03)
        for actual, expected in zip(model.accuracies, true_accuracies)
    )


def test_rejects_low_quality_documents_but_tolerates_one_failed_rule(spark):
    good_texts = [generate_text(n) for n in range(100)] + [
        generate_text(n).replace(".\n", "\n").rstrip(".") for n in range(100, 110)
    ]
    bad_texts = [
        corrupt(generate_text(n))
        for n in range(8)
        for corrupt in TEXT_CORRUPTIONS.values()
    ]
    scored_df, model = score_quality(
        create_partitioned_df(spark, enumerate(good_texts + bad_texts))
    )
    actual = scored_df.orderBy("doc_id").collect()
    assert [row.kept for row in actual] == [True] * len(good_texts) + [False] * len(
        bad_texts
    )
    assert all(BAD in row.votes for row in actual[100:110])
    assert all(
        row.quality == pytest.approx(model.probability(row.votes)) for row in actual
    )


def test_preserves_all_rows_and_columns_of_clean_corpus(spark):
    docs_df = add_conflicting_columns(
        create_partitioned_df(
            spark, [(None, generate_text(n % 40, lines=3 + n % 40)) for n in range(60)]
        ),
        "n_words",
        "kept",
    )
    assert sorted(keep_good_documents(docs_df).collect()) == sorted(docs_df.collect())


def test_empty_input_returns_no_rows(spark):
    assert keep_good_documents(spark.createDataFrame([], DOCS_SCHEMA)).collect() == []


def test_verdicts_agree_with_held_out_labels(spark, sample_dir):
    labels_df = read_corpus(spark, sample_dir, "labels").selectExpr(
        "doc_id", "quality = 1 AS is_good"
    )
    verdicts_df = (
        quality_verdicts(spark, sample_dir)
        .filter("NOT base_failed")
        .join(labels_df, "doc_id")
    )
    confusion_matrix = Counter((row.is_good, row.kept) for row in verdicts_df.collect())
    assert confusion_matrix[True, False] <= 0.01 * confusion_matrix[True, True]
    assert confusion_matrix[False, True] <= 0.05 * confusion_matrix[False, False]
