"""Helpers for building small test corpora. All words and texts are synthetic."""

import random

DOCS_SCHEMA = "doc_id bigint, text string"

_SYLLABLES = ["ba", "ke", "lo", "mi", "nu", "ré", "sa", "to", "vi", "zü", "an", "or"]
_FUNCTION_WORDS = ["a", "of", "the", "in", "and", "to"]


def generate_word(rng):
    return (
        rng.choice(_FUNCTION_WORDS)
        if rng.random() < 0.3
        else "".join(rng.choices(_SYLLABLES, k=3))
    )


def generate_sentence(rng, words=12):
    return " ".join(generate_word(rng) for _ in range(words)).capitalize() + "."


def generate_text(seed, lines=4, sentences=2):
    rng = random.Random(seed)
    return "\n".join(
        " ".join(generate_sentence(rng) for _ in range(sentences)) for _ in range(lines)
    )


def create_partitioned_df(spark, rows, schema=DOCS_SCHEMA, files=3):
    """Create a cached DataFrame from ``rows`` with ``files`` partitions."""
    return (
        spark.createDataFrame(list(rows), schema).coalesce(1).repartition(files).cache()
    )


def add_conflicting_columns(df, *column_names):
    """Add columns that collide with an operator's internal column names, plus one whose name needs quoting."""
    return df.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in (*column_names, "row", "a.b c"))
    )


def brute_force_components(nodes, has_edge):
    """Map each node to the smallest node in its connected component by checking all pairs."""
    labels = {node: node for node in nodes}
    for a in labels:
        for b in labels:
            if labels[a] != labels[b] and has_edge(a, b):
                min_label, max_label = sorted((labels[a], labels[b]))
                labels.update(
                    {
                        node: min_label
                        for node, label in labels.items()
                        if label == max_label
                    }
                )
    return labels


def assert_no_python_udfs(df):
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert not any(name in plan for name in ("Python", "Pandas", "Arrow"))
