"""Build training shards from raw documents: quality filtering, deduplication, decontamination, mixing and sharding.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory, and processes the full output of
the previous stage. All stages except the last preserve the input columns, regardless of their names. No stage
truncates long texts, and every stage returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession

from trackledger.llm.decontamination import decontaminate
from trackledger.llm.frames import store
from trackledger.llm.mixing import mix_sources
from trackledger.llm.quality import keep_good_documents
from trackledger.llm.queries import SHARDS, SOURCE_WEIGHTS, read_corpus
from trackledger.llm.sharding import shard_by_bytes
from trackledger.llm.simhash import drop_near_duplicates


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the voting rules classify as likely high quality.

    Null and empty texts are dropped. Duplicate rows are evaluated individually and get the same result.
    """
    return keep_good_documents(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the first document in each connected component of SimHash matches.

    Duplicate rows share a component, as do all texts with no words. Null IDs sort last.
    """
    return drop_near_duplicates(docs, max_distance=2, shingle_words=3)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the benchmark in ``sf_dir``.

    Each row is checked on its text alone, so null and empty texts are kept and duplicate rows get the same result.
    """
    return decontaminate(docs, read_corpus(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to match the source weights, and interleave the sources.

    Null is treated as a separate source, texts with no words are dropped, and duplicate rows count individually.
    """
    return mix_sources(docs, SOURCE_WEIGHTS, share=1.0, max_epochs=3).documents()


def cut_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot``, preserving the mix order so that every shard reflects the source weights.

    Every row gets a slot, including duplicates and null texts. Existing columns with these names are overwritten.
    """
    return shard_by_bytes(docs, SHARDS, order_by=_get_storage_order(docs))


def _get_storage_order(docs: DataFrame) -> list[Column]:
    """Return the sort columns for file order, falling back to ``doc_id`` if the rows are not read from Parquet."""
    try:
        file_metadata = docs.metadataColumn("_metadata")
    except AnalysisException:
        return [docs["doc_id"]]
    return [file_metadata["file_name"], file_metadata["row_index"]]


STAGES = [
    ("quality_rules", filter_by_quality),
    ("simhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_to_weights),
    ("sharding", cut_into_shards),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet for the next stage."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
