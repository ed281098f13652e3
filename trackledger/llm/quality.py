"""Score document quality with weak supervision.

A filter that requires all rules to pass drops every good document that fails one of them. Here each rule is a
labeling function that votes or abstains. Rule accuracies are estimated from the votes over the whole corpus, and a
document is kept if it is likely to be good. No labels are needed, and the texts are read once and never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackledger.llm.frames import (
    WORD_PATTERN,
    bind_once,
    project,
    store,
    text_or_empty,
    unpack_row,
    split_words,
)
from trackledger.llm.label_model import ABSTAIN, BAD, GOOD, LabelModel, fit_label_model


class Rule(NamedTuple):
    """SQL conditions on the columns of ``measures``. If neither holds, the rule abstains."""

    name: str
    bad_if: str
    good_if: str


RULES = (
    Rule("symbols", "n_symbols > 0.1 * n_words", "n_symbols < 0.02 * n_words"),
    Rule("letters", "n_letters < 0.75 * word_chars", "n_letters > 0.9 * word_chars"),
    Rule("capitals", "n_capitals > 0.5 * n_letters", "n_capitals < 0.2 * n_letters"),
    Rule("mark_runs", "n_mark_runs > 0.1 * n_words", "n_mark_runs < 0.01 * n_words"),
    Rule(
        "letterless_words",
        "n_letterless_words > 0.2 * n_words",
        "n_letterless_words < 0.05 * n_words",
    ),
    Rule(
        "word_length",
        "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words",
        "word_chars BETWEEN 4.5 * n_words AND 6.5 * n_words",
    ),
    # Prose is full of short function words in most languages; menus and keyword lists have none.
    Rule(
        "function_words",
        "n_short_words < 0.08 * n_words",
        "n_short_words > 0.15 * n_words",
    ),
    Rule(
        "repeated_lines", "n_dup_lines > 0.5 * n_lines", "n_dup_lines < 0.1 * n_lines"
    ),
    Rule(
        "repeated_phrases",
        "n_repeat_words > 0.5 * n_words",
        "n_repeat_words < 0.2 * n_words",
    ),
    Rule(
        "vocabulary",
        "n_distinct_words < 3 * sqrt(n_words)",
        "n_distinct_words > 5 * sqrt(n_words)",
    ),
    Rule(
        "sentence_ends",
        "n_ended_lines < 0.3 * n_lines",
        "n_ended_lines > 0.8 * n_lines",
    ),
)

# Hard filter for documents that are too short or too repetitive to be useful, regardless of the rule votes.
BASE_FAILURE_CONDITION = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"

# The driver collects one count per vote pattern, so at most 3 ** MAX_RULES rows.
MAX_RULES = 12
# Ratios are unreliable below this word count, so all rules abstain.
_MIN_WORDS_TO_VOTE = 20
_WINDOW_WORDS = 3


class QualityScores(NamedTuple):
    documents: DataFrame
    model: LabelModel


def measures(text: Column) -> Column:
    """Return a struct of the text metrics available to rules.

    ``word_chars`` counts the code points in words. Lines without words are ignored. ``n_dup_lines`` counts
    duplicates of earlier lines, and ``n_repeat_words`` counts words covered by a trigram that occurs more than once.
    """

    def count_matches(pattern: str) -> Column:
        return F.regexp_count(F.concat(F.lit(" "), text), F.lit(pattern))

    def build_metrics(tokens: Column, lines: Column) -> Column:
        word_chars = F.length(F.array_join(tokens, ""))
        metrics = {
            "n_words": F.size(tokens),
            "word_chars": word_chars,
            "n_symbols": count_matches(r"[#*$%&|<>]"),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": bind_once(
                _window_hashes(tokens), _count_words_in_repeats
            ),
            "n_lines": F.size(lines),
            "n_ended_lines": F.size(F.filter(lines, _ends_a_sentence)),
            "n_distinct_words": F.size(F.array_distinct(tokens)),
            "n_short_words": count_matches(r"\s\p{L}{1,3}+[.,]?(?!\S)"),
            "n_letterless_words": count_matches(r"\s[^\s\p{L}]++(?!\S)"),
            "n_letters": word_chars - count_matches(r"[^\p{L}\s\p{M}]"),
            "n_capitals": count_matches(r"\p{Lu}"),
            "n_mark_runs": count_matches(r"[!?#*$%&]{2,}"),
        }
        return F.struct(
            *(count.cast("bigint").alias(name) for name, count in metrics.items())
        )

    lines_with_words = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return bind_once(
        split_words(text),
        lambda tokens: bind_once(
            lines_with_words, lambda lines: build_metrics(tokens, lines)
        ),
    )


def _ends_a_sentence(line: Column) -> Column:
    return F.contains(
        F.lit('.!?…。！？"”»'), F.right(F.rtrim(line, F.lit(" \t\v\f\r")), F.lit(1))
    )


def _window_hashes(tokens: Column) -> Column:
    start_tokens = F.slice(
        tokens, 1, F.greatest(F.size(tokens) - _WINDOW_WORDS + 1, F.lit(0))
    )
    return F.transform(
        start_tokens,
        lambda word, i: F.xxhash64(
            word, *(tokens[i + n] for n in range(1, _WINDOW_WORDS))
        ),
    )


def _count_words_in_repeats(windows: Column) -> Column:
    """Count the words covered by repeated n-grams. Sorting makes duplicates adjacent, keeping the cost O(n log n)."""

    def count_covered_words(ngrams: Column) -> Column:
        def get_duplicate_starts(left: Column, right: Column) -> Column:
            return F.when(
                left["hash"] == right["hash"], F.array(left["start"], right["start"])
            )

        starts = F.flatten(
            F.array_compact(
                F.zip_with(
                    ngrams, F.slice(ngrams, 2, F.size(ngrams)), get_duplicate_starts
                )
            )
        )
        spans = F.transform(
            F.array_distinct(starts),
            lambda start: F.array(*(start + n for n in range(_WINDOW_WORDS))),
        )
        return F.size(F.array_distinct(F.flatten(spans)))

    indexed = F.transform(
        windows, lambda window, i: F.struct(window.alias("hash"), i.alias("start"))
    )
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(
        bind_once(F.sort_array(indexed), count_covered_words)
    )


def score_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    threshold: float = 0.5,
    text_col: str = "text",
    carry: Sequence[str] = ("*",),
) -> QualityScores:
    """Fit the label model and return it with the scored documents.

    Each row has the ``carry`` columns, the metrics from ``measures``, ``votes`` (one per rule: 1 good, -1 bad,
    0 abstained), ``quality`` (the probability that the document is good), ``base_failed``
    (``BASE_FAILURE_CONDITION``) and ``kept`` (not failed, and ``quality`` is at least ``threshold``).

    Null text is treated as empty: all its counts are 0 and it fails. Long texts are not truncated. IDs are ignored,
    and duplicate rows are each scored and counted. Empty input returns a model with only its priors.
    """
    scored_df, model = _fit_and_score(docs, rules, threshold, text_col, carry)
    return QualityScores(unpack_row(scored_df, *scored_df.drop("row").columns), model)


def keep_good_documents(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    threshold: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Return the input rows that ``score_quality`` marks as ``kept``, unchanged."""
    scored_df, _ = _fit_and_score(docs, rules, threshold, text_col, ["*"])
    return unpack_row(scored_df.filter("kept"))


def _fit_and_score(
    docs: DataFrame,
    rules: Sequence[Rule],
    threshold: float,
    text_col: str,
    carry: Sequence[str],
) -> tuple[DataFrame, LabelModel]:
    if not 1 <= len(rules) <= MAX_RULES:
        raise ValueError(f"give between 1 and {MAX_RULES} rules")
    metrics_df = store(
        project(docs, row=F.struct(*carry), measures=measures(text_or_empty(text_col)))
    )
    votes_df = metrics_df.select("row", "measures.*").withColumn(
        "votes", F.array(*map(_build_vote_column, rules))
    )
    pattern_counts = {
        tuple(votes): count
        for votes, count in votes_df.groupBy("votes").count().collect()
    }
    model = fit_label_model(pattern_counts, len(rules))

    evidence = (
        F.get(
            F.lit([accuracy.evidence(vote) for vote in (BAD, ABSTAIN, GOOD)]),
            F.col("votes")[rule_idx] - BAD,
        )
        for rule_idx, accuracy in enumerate(model.accuracies)
    )
    scored_df = (
        votes_df.withColumn(
            "quality", (1 + F.tanh((model.prior_log_odds + sum(evidence)) / 2)) / 2
        )
        .withColumn("base_failed", F.expr(BASE_FAILURE_CONDITION))
        .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= threshold))
    )
    return scored_df, model


def _build_vote_column(rule: Rule) -> Column:
    abstain_if_short = F.when(F.col("n_words") < _MIN_WORDS_TO_VOTE, ABSTAIN)
    return (
        abstain_if_short.when(F.expr(rule.bad_if), BAD)
        .when(F.expr(rule.good_if), GOOD)
        .otherwise(ABSTAIN)
    )
