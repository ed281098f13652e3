"""Queries that apply each corpus operator, with its production settings, to a full table in a corpus directory.

The directory contains ``documents`` (doc_id, text, source), ``pages`` (page_id, url, html), ``benchmark`` (item_id,
text) and ``conversations`` (conv_id, turn, role, text), each stored as ``<table>.parquet``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackledger.llm.decontamination import find_leaks
from trackledger.llm.frames import text_or_empty
from trackledger.llm.fuzzy_lines import remove_fuzzy_lines
from trackledger.llm.mixing import mix_sources
from trackledger.llm.quality import score_quality
from trackledger.llm.quotations import format_chats, link_replies
from trackledger.llm.repeats import remove_repeats
from trackledger.llm.sharding import shard_by_bytes, stored_bytes
from trackledger.llm.simhash import find_near_duplicate_groups
from trackledger.llm.url_rules import ALLOW, BLOCK, RULE_SCHEMA, apply_url_rules
from trackledger.llm.warc import index_archive, write_archive
from trackledger.sources.filesystem import escape_glob
from trackledger.sources.scratch import Scratch

# Mixing weights, assigned to the sources in name order.
SOURCE_WEIGHTS = (5, 2, 1)
SHARDS = 40
URL_RULES = (
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
)
# The pages have no capture timestamp; a fixed one keeps the archive reproducible.
CAPTURED_AT = datetime(2024, 9, 1)


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    return spark.read.parquet(escape_glob(f"{data_dir}/{table}.parquet"))


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to a WARC archive in scratch space, read it back and return each page's index entry."""
    archive_path = Scratch(spark).locate("archive")
    write_archive(read_corpus(spark, data_dir, "pages"), archive_path, CAPTURED_AT)
    index_df = index_archive(spark, archive_path)
    return index_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "file"
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is covered by previously seen 100-byte substrings, and a digest of the rest."""
    n_bytes = F.octet_length(text_or_empty("text")).cast("bigint")
    return remove_repeats(
        read_corpus(spark, data_dir).select("doc_id", "text"), min_bytes=100
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def reply_ordered_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the conversations as chat transcripts in reply order, with quotes removed."""
    return format_chats(link_replies(read_corpus(spark, data_dir, "conversations")))


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of 3-word shingles and its connected component at Hamming distance <= 2."""
    groups_df = find_near_duplicate_groups(
        read_corpus(spark, data_dir), max_distance=2, shingle_words=3
    )
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matching benchmark item IDs and minimum edit distance."""
    docs = read_corpus(spark, data_dir)
    leaks_df = (
        find_leaks(docs, read_corpus(spark, data_dir, "benchmark"))
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
            F.min("edits").alias("edits"),
        )
    )
    joined_df = docs.select("doc_id").join(
        leaks_df.withColumnRenamed("doc_id", "id"), F.expr("doc_id <=> id"), "left"
    )
    return joined_df.selectExpr(
        "doc_id",
        "edits IS NOT NULL AS contaminated",
        "coalesce(item_ids, array()) AS item_ids",
        "edits",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document word usage for a source mix the size of the corpus, capped at 3 epochs."""
    return mix_sources(
        read_corpus(spark, data_dir), SOURCE_WEIGHTS, share=1.0, max_epochs=3
    ).usage()


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, with a checksum of its text.

    The sharding strategy (``law``) balances bytes. Adding a shard would move every boundary, so ``grown_shard`` is null.
    """
    docs = read_corpus(spark, data_dir)
    sizes_df = docs.select(
        "doc_id",
        F.crc32(text_or_empty("text")).alias("text_crc32"),
        stored_bytes("text").alias("size"),
    )
    return shard_by_bytes(
        sizes_df, SHARDS, ["doc_id", "text_crc32"], F.col("size")
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host and path, the rule applied from ``URL_RULES`` and the resulting verdict."""
    pages = read_corpus(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(pages, spark.createDataFrame(URL_RULES, RULE_SCHEMA)).drop(
        "url"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic text metrics, filter result and probability of being good."""
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    scores = score_quality(read_corpus(spark, data_dir), carry=["doc_id"])
    return scores.documents.select(
        "doc_id", *metric_cols, "base_failed", "kept", "quality"
    )


def fuzzy_line_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact and near duplicates of earlier lines from each document, and report which lines were removed."""
    return remove_fuzzy_lines(
        read_corpus(spark, data_dir).select("doc_id", "text")
    ).drop("text")
