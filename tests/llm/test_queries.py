"""Test each operator against a Python reference, using production settings and a full sample table."""

import hashlib
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import brute_force_components
from tests.llm.test_fuzzy_lines import shingles
from tests.llm.test_quality import compute_expected_counts
from tests.llm.test_repeats import find_repeated_spans
from tests.llm.test_sharding import compute_expected_assignments
from tests.llm.test_url_rules import compute_expected_verdict
from tests.llm.test_warc import digest
from trackledger.llm import queries
from trackledger.llm.arrays import label_components
from trackledger.llm.simhash import simhash


@pytest.fixture(scope="module")
def rows_of(sample_dir):
    def read_sorted_rows(table_name, *columns):
        return sorted(
            zip(
                *pq.read_table(
                    f"{sample_dir}/{table_name}.parquet", columns=list(columns)
                )
                .to_pydict()
                .values()
            )
        )

    return read_sorted_rows


@pytest.fixture(scope="module")
def texts(rows_of):
    return {
        doc_id: text or "" for doc_id, text in rows_of("documents", "doc_id", "text")
    }


@pytest.fixture
def result_of(spark, sample_dir):
    """Return a query runner that checks the leading columns against ``schema`` and collects them as sorted rows."""

    def run_query(query, schema):
        expected_dtypes = [tuple(column.split()) for column in schema.split(", ")]
        result_df = query(spark, sample_dir)
        assert result_df.dtypes[: len(expected_dtypes)] == expected_dtypes
        return sorted(row[: len(expected_dtypes)] for row in result_df.collect())

    return run_query


def test_archive_round_trip(result_of, rows_of):
    pages = [
        (page_id, html or "") for page_id, html in rows_of("pages", "page_id", "html")
    ]
    max_id_by_html = {html: page_id for page_id, html in pages}
    schema = "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"
    assert result_of(queries.archive_round_trip, schema) == [
        (
            page_id,
            len(html.encode()),
            digest(html),
            *(
                ("response", None)
                if max_id_by_html[html] == page_id
                else ("revisit", max_id_by_html[html])
            ),
        )
        for page_id, html in pages
    ]


def test_repeated_substrings(result_of, texts):
    encoded_texts = [text.encode() for text in texts.values()]
    expected = []
    for doc_id, data, spans in zip(
        texts, encoded_texts, find_repeated_spans(encoded_texts, 100)
    ):
        boundaries = [0, *(offset for span in spans for offset in span), len(data)]
        kept_bytes = b"".join(
            data[start:stop] for start, stop in zip(boundaries[::2], boundaries[1::2])
        )
        expected.append(
            (
                doc_id,
                len(data),
                len(data) - len(kept_bytes),
                len(spans),
                hashlib.sha256(kept_bytes).hexdigest(),
            )
        )
    schema = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"
    assert result_of(queries.repeated_substrings, schema) == expected


def test_simhash_components(result_of, texts):
    fingerprints = {doc_id: simhash(text.encode()) for doc_id, text in texts.items()}
    component_ids = brute_force_components(
        fingerprints, lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    )
    actual = result_of(
        queries.simhash_components,
        "doc_id bigint, fingerprint string, component_id bigint",
    )
    assert actual == [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_ids[doc_id])
        for doc_id in texts
    ]


def test_url_verdicts(result_of, rows_of):
    actual = result_of(
        queries.url_verdicts,
        "page_id bigint, host string, path string, rule string, verdict string",
    )
    assert actual == [
        (page_id, *compute_expected_verdict(url, queries.URL_RULES))
        for page_id, url in rows_of("pages", "page_id", "url")
    ]


def test_benchmark_leaks_include_exact_matches_and_require_long_common_substring(
    result_of, rows_of, texts
):
    items = {
        item_id: text.lower()
        for item_id, text in rows_of("benchmark", "item_id", "text")
    }
    actual = result_of(
        queries.benchmark_leaks,
        "doc_id bigint, contaminated boolean, item_ids array<bigint>",
    )
    assert [row[0] for row in actual] == list(texts) and any(row[1] for row in actual)
    for doc_id, contaminated, item_ids in actual:
        text = texts[doc_id].lower()
        assert {item_id for item_id, item in items.items() if item in text} <= set(
            item_ids
        ) and contaminated == bool(item_ids)
        assert all(
            any(
                items[item_id][start : start + 25] in text
                for start in range(len(items[item_id]) - 24)
            )
            for item_id in item_ids
        )


def test_source_mix(result_of, rows_of):
    actual = result_of(
        queries.source_mix,
        "doc_id bigint, size bigint, source_size bigint, target double, taken bigint",
    )
    source_by_doc = dict(rows_of("documents", "doc_id", "source"))
    words_by_source = Counter()
    for doc_id, size, _, _, sampled_words in actual:
        assert sampled_words <= 3 * size
        words_by_source[source_by_doc[doc_id]] += sampled_words
    targets = {source_by_doc[row[0]]: row[3] for row in actual}
    assert [row[0] for row in actual] == list(
        source_by_doc
    ) and words_by_source == pytest.approx(targets, abs=0.5)
    assert sum(targets.values()) == pytest.approx(sum(row[1] for row in actual))


def test_balanced_shards(result_of, texts):
    assignments = compute_expected_assignments(
        [len(text.encode()) + 16 for text in texts.values()], 40
    )
    schema = "doc_id bigint, size bigint, text_crc32 bigint, law string, shard int, slot bigint, grown_shard int"
    assert result_of(queries.balanced_shards, schema) == [
        (doc_id, size, zlib.crc32(texts[doc_id].encode()), "bytes", shard, slot, None)
        for doc_id, (size, shard, slot) in zip(texts, assignments)
    ]


def test_quality_verdicts(result_of, texts):
    count_fields = (
        f"{name} bigint"
        for name in (
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        )
    )
    actual = result_of(
        queries.quality_verdicts,
        f"doc_id bigint, {', '.join(count_fields)}, base_failed boolean",
    )
    assert actual == [
        (doc_id, *compute_expected_counts(text)) for doc_id, text in texts.items()
    ]


def test_conversations_without_quotes_preserve_order_and_text(
    spark, sample_dir, rows_of
):
    messages_df = queries.reply_ordered_chats(spark, sample_dir).selectExpr(
        "conv_id", "inline(messages)"
    )
    actual = messages_df.select("conv_id", "position", "role", "text").collect()
    assert sorted(actual) == rows_of("conversations", "conv_id", "turn", "role", "text")


def test_fuzzy_line_removals_have_high_recall_and_no_false_positives(result_of, texts):
    lines = {
        (doc_id, line_idx): line
        for doc_id, text in texts.items()
        for line_idx, line in enumerate(text.split("\n"))
        if line.strip()
    }
    shingle_sets = [shingles(line) for line in lines.values()]
    shingle_counts = Counter(
        shingle for line_shingles in shingle_sets for shingle in line_shingles
    )
    inverted_index = defaultdict(list)
    edges = [(0, 0)]
    for i, line_shingles in enumerate(shingle_sets):
        # Prefix filtering: a line sharing 80% of these shingles must overlap any subset larger than 20% of them.
        rarest_shingles = sorted(line_shingles, key=shingle_counts.get)[
            : len(line_shingles) // 5 + 1
        ]
        candidates = {
            j
            for shingle in rarest_shingles
            for j in inverted_index[shingle]
            if 4 * len(shingle_sets[j]) <= 5 * len(line_shingles)
        }
        edges += [
            (i, j)
            for j in candidates
            if 9 * len(line_shingles & shingle_sets[j])
            >= 4 * (len(line_shingles) + len(shingle_sets[j]))
        ]
        for shingle in line_shingles:
            inverted_index[shingle].append(i)
    component_ids = label_components(len(shingle_sets), *np.array(edges).T)
    expected = {line_key for i, line_key in enumerate(lines) if component_ids[i] != i}

    result = result_of(
        queries.fuzzy_line_removals, "doc_id bigint, removed_lines array<int>"
    )
    actual = {
        (doc_id, line_idx)
        for doc_id, removed_lines in result
        for line_idx in removed_lines
    }
    assert (
        len(result) == len(texts)
        and actual <= expected
        and len(actual) >= 0.998 * len(expected)
    )
