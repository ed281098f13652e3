"""Write pages to a sharded, byte-for-byte reproducible WARC archive, and read it back.

Tasks write each file under a temporary name and rename it once complete. Writes are idempotent: a retried task produces
the same bytes, so either attempt may commit. The manifest is committed last and is the readers' only source of truth.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import count, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trackledger.llm.arrays import batch_by_size
from trackledger.llm.frames import (
    Workspace,
    project,
    get_shuffle_partitions,
    store,
    text_or_empty,
)
from trackledger.llm.ranges import MAX_RANGES, compute_range_id
from trackledger.llm.warc_records import (
    CaptureKey,
    build_info_record,
    build_page_record,
    read_pages,
)
from trackledger.sources.filesystem import Folder, escape_glob

MANIFEST = "manifest"
MANIFEST_SCHEMA = (
    "file string, shard int, part int, records bigint, bytes bigint, sha256 string"
)
RECORD_SCHEMA = (
    "page_id bigint, url string, record_type string, record_id string, original_record_id string, "
    "payload_digest string, payload binary, file string"
)

_HEADER_BYTES = 512
_SAMPLES_PER_SHARD = 16
_BYTES_PER_BATCH = 1 << 23


@dataclass(frozen=True)
class ArchiveLayout:
    """Shard and file size settings for an archive.

    A shard is a URL range of about ``shard_bytes`` uncompressed, or less if needed to get roughly ``min_shards``
    shards. Within a shard, the writer rolls over to a new file before exceeding ``file_bytes`` on disk.
    """

    file_bytes: int = 1_000_000_000
    shard_bytes: int = 8_000_000_000
    min_shards: int = 48
    prefix: str = "pages"

    def __post_init__(self):
        if min(self.file_bytes, self.shard_bytes, self.min_shards) < 1:
            raise ValueError("all sizes of a layout must be at least 1")


def write_archive(
    pages: DataFrame,
    location: str,
    captured_at: datetime,
    layout: ArchiveLayout = ArchiveLayout(),
    min_revisit_bytes: int = 0,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
) -> DataFrame:
    """Write one WARC record per row, sorted by URL and id, and return the manifest (one row per file).

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the largest id, then URL, is
    written as a response and the rest as revisits. All records are dated ``captured_at``, assumed UTC if naive.
    Executors must be able to reach ``location`` through ``pyarrow.fs``. Raises ``FileExistsError`` if a manifest
    already exists; a run that failed before committing its manifest is safe to retry.

    A null payload is treated as empty, and an oversized record gets its own file. A null or empty URL is written
    as ``about:blank``. A null id sorts first and is omitted from the header. Duplicate rows each get a record.
    Empty input produces an empty manifest and no files.
    """
    spark = pages.sparkSession
    folder = Folder(pages.sparkSession, location)
    if folder.exists(MANIFEST):
        raise FileExistsError(folder.locate(MANIFEST))
    folder.create()
    payload = text_or_empty(payload_col).cast("binary")
    key = F.struct(
        F.col(url_col).cast("string").alias("url"),
        F.col(id_col).cast("bigint").alias("page_id"),
        F.unhex(F.sha1(payload)).alias("sha1"),
    )
    keyed = project(pages, key=key, payload=payload)
    date = (
        captured_at.astimezone(UTC) if captured_at.tzinfo else captured_at
    ).strftime("%Y-%m-%dT%H:%M:%SZ")
    writer = _ShardWriter(
        folder.location,
        layout,
        date,
        min_revisit_bytes,
        _ddl_to_arrow_schema(MANIFEST_SCHEMA),
    )

    with Workspace(spark) as workspace:
        sizes = workspace.keep(
            keyed.select("key", F.octet_length("payload").cast("bigint").alias("size"))
        )
        # Union in a marker row pointing each revisit to its original, so payloads are shuffled only once.
        marked = keyed.unionByName(
            _find_duplicate_payloads(sizes, min_revisit_bytes, workspace),
            allowMissingColumns=True,
        )
        shard_id, num_shards = _compute_shard_id(sizes, layout)
        sorted_df = (
            marked.withColumn("shard", shard_id)
            .repartitionById(num_shards, "shard")
            .sortWithinPartitions("shard", "key", F.isnull("original"))
        )
        temp_manifest = f"_{MANIFEST}-{uuid.uuid4().hex}"
        sorted_df.mapInArrow(writer.write, MANIFEST_SCHEMA).repartition(1).write.json(
            folder.locate(temp_manifest)
        )
    folder.move(temp_manifest, MANIFEST)
    return read_manifest(spark, location)


def read_manifest(spark: SparkSession, location: str) -> DataFrame:
    """Read a committed archive's manifest: one row per file, with its page ``records``, ``bytes`` and ``sha256``."""
    folder = Folder(spark, location)
    if not folder.exists(MANIFEST):
        raise FileNotFoundError(f"{location} holds no finished archive")
    return spark.read.schema(MANIFEST_SCHEMA).json(
        escape_glob(folder.locate(MANIFEST)), mode="FAILFAST"
    )


def read_archive(spark: SparkSession, location: str) -> DataFrame:
    """Read the page records (``RECORD_SCHEMA``) from the files in the manifest. Revisits have a null ``payload``.

    Validates every digest and each file's record count, and fails the job on a mismatch.
    """
    manifest = read_manifest(spark, location)
    root = Folder(spark, location).location
    schema = _ddl_to_arrow_schema(RECORD_SCHEMA)

    def read_records(entries: Iterable[dict]) -> Iterator[dict]:
        fs, path = _resolve_filesystem(root)
        for entry in entries:
            num_records = 0
            with fs.open_input_stream(
                f"{path}/{entry['file']}", compression=None
            ) as stream:
                for num_records, page in enumerate(read_pages(stream), 1):
                    yield page | {"file": entry["file"]}
            if num_records != entry["records"]:
                raise ValueError(
                    f"{entry['file']} has {num_records} of its {entry['records']} records"
                )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pages = read_records(_rows(batches))
        for batch in batch_by_size(
            pages,
            lambda page: len(page["payload"] or b"") + _HEADER_BYTES,
            _BYTES_PER_BATCH,
        ):
            yield pa.RecordBatch.from_pylist(batch, schema)

    num_partitions = min(max(manifest.count(), 1), get_shuffle_partitions(spark))
    return manifest.repartition(num_partitions).mapInArrow(
        read_partition, RECORD_SCHEMA
    )


def index_archive(spark: SparkSession, location: str) -> DataFrame:
    """Return the ``read_archive`` records without payloads, resolving each revisit to its original response.

    ``payload_bytes`` is the full payload size. For revisits, ``refers_to`` is the response's ``page_id``.
    """
    payload_bytes = F.octet_length("payload").cast("bigint")
    records = store(
        read_archive(spark, location)
        .withColumn("payload_bytes", payload_bytes)
        .drop("payload")
    )
    responses = records.where("record_type = 'response'")
    originals = responses.selectExpr(
        "record_id AS original_record_id", "page_id AS refers_to", "payload_bytes"
    )
    revisits = records.where("record_type = 'revisit'").drop("payload_bytes")
    return responses.unionByName(
        revisits.join(originals, "original_record_id", "left"), allowMissingColumns=True
    )


def _find_duplicate_payloads(
    sizes: DataFrame, min_bytes: int, workspace: Workspace
) -> DataFrame:
    """Map the ``key`` of each record with a duplicate payload to the key of its ``original``."""
    eligible = sizes.where(F.col("size") >= min_bytes).select("key", "key.sha1")
    originals = (
        eligible.groupBy("sha1")
        .agg(
            F.max_by("key", F.struct("key.page_id", "key.url")).alias("original"),
            F.count("*").alias("copies"),
        )
        .where("copies > 1")
    )
    return (
        eligible.join(workspace.keep(originals), "sha1")
        .where("key != original")
        .select("key", "original")
    )


def _compute_shard_id(sizes: DataFrame, layout: ArchiveLayout) -> tuple[Column, int]:
    """Return the shard id column and shard count, balancing bytes with a size-weighted hash sample of the keys."""
    record_bytes = F.col("size") + _HEADER_BYTES
    total_bytes = sizes.agg(F.sum(record_bytes)).first()[0] or 0
    num_shards = max(total_bytes // layout.shard_bytes, layout.min_shards)
    samples_per_shard = max(min(_SAMPLES_PER_SHARD, MAX_RANGES // num_shards), 1)
    stride = total_bytes // (num_shards * samples_per_shard) + 1
    return compute_range_id(
        sizes.where(F.pmod(F.xxhash64("key"), F.lit(stride)) < record_bytes),
        every=samples_per_shard,
    )


def _ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop location to a PyArrow file system and path, URL-encoding it and mapping ``s3a`` to ``s3``."""
    scheme, _, rest = location.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )


@dataclass(frozen=True)
class _ShardWriter:
    location: str
    layout: ArchiveLayout
    date: str
    min_revisit_bytes: int
    manifest_schema: pa.Schema

    def write(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Write sorted rows to WARC files and yield their manifest rows."""
        for shard_id, rows in groupby(_rows(batches), itemgetter("shard")):
            yield pa.RecordBatch.from_pylist(
                list(self._roll(shard_id, self._records(rows))), self.manifest_schema
            )

    def _records(self, rows: Iterable[dict]) -> Iterator[bytes]:
        for key, group in groupby(rows, itemgetter("key")):
            original, repeat_counter = None, count()
            for row in group:
                if row["original"]:
                    original = CaptureKey(**row["original"])
                    continue
                capture = CaptureKey(**key, repeat=next(repeat_counter))
                yield build_page_record(capture, row["payload"], self.date, original)
                if len(row["payload"]) >= self.min_revisit_bytes:
                    original = original or capture

    def _roll(self, shard_id: int, records: Iterator[bytes]) -> Iterator[dict]:
        fs, path = _resolve_filesystem(self.location)
        record = next(records, None)
        part_counter = count()
        while record:
            part = next(part_counter)
            name = f"{self.layout.prefix}-{shard_id:06d}-{part:05d}.warc.gz"
            temp_path = f"{path}/_{name}.{uuid.uuid4().hex}.open"
            info_record = build_info_record(name, self.date)
            checksum = hashlib.sha256(info_record)
            size = len(info_record)
            num_records = 0
            with fs.open_output_stream(
                temp_path, compression=None, buffer_size=_BYTES_PER_BATCH
            ) as stream:
                stream.write(info_record)
                while record and (
                    not num_records or size + len(record) <= self.layout.file_bytes
                ):
                    stream.write(record)
                    checksum.update(record)
                    size, num_records, record = (
                        size + len(record),
                        num_records + 1,
                        next(records, None),
                    )
            fs.move(temp_path, f"{path}/{name}")
            yield dict(
                file=name,
                shard=shard_id,
                part=part,
                records=num_records,
                bytes=size,
                sha256=checksum.hexdigest(),
            )
