"""The landing folder: one raw JSON Lines file per run, stored exactly as it was fetched.

A landed file is either a ``.jsonl`` file written by an external program or a folder of part files written by Spark,
which allows runs of any size to be written and read in parallel::

    raw/tracks/tracks_20240701_070007.jsonl
    raw/tracks/tracks_20240702_070005.jsonl/part-00000-...
    raw/tracks/tracks_20240703_070007.jsonl/landed=1719990007000000/part-00000-...

Following Spark's convention, a folder is complete only once it has a ``_SUCCESS`` marker, so loads never pick up
partially written files. An explicit landing timestamp is encoded in a folder name (microseconds since the Unix
epoch), because copies and object stores do not preserve modification times. If none was provided, the
modification time is used.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection, Iterator, Sequence
from datetime import datetime
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackledger.functions.times import microseconds_sql
from trackledger.session import run_concurrently
from trackledger.sources.filesystem import (
    UNLIMITED_FILE_AGE_OPTIONS,
    Folder,
    escape_glob,
)

# A run's file path is the prefix, the run start time formatted as yyyyMMdd_HHmmss, and the suffix.
FILE_PREFIX = "raw/tracks/tracks_"
FILE_SUFFIX = ".jsonl"

_PART = "part-"
_TIMESTAMP_MARKER = "landed"
_SUCCESS_MARKER = "_SUCCESS"
# Spark's reader strips a byte order mark (BOM) at the start of a part file, and any line may end up first. Lines that
# start with a BOM, ignoring leading spaces, are therefore escaped with an extra space on write and unescaped on read.
_STARTS_WITH_BOM = "startswith(ltrim({}), '\ufeff')"
_EPOCH = datetime(1970, 1, 1)
_READ_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}


def run_file_path(run_at_column: str = "run_at", with_fraction: bool = False) -> Column:
    """Build a run's file path. ``with_fraction`` adds fractional seconds to distinguish runs in the same second."""
    timestamp_sql = f"translate(CAST({run_at_column} AS STRING), ' .-:', '__')"
    return F.expr(
        f"concat('{FILE_PREFIX}', {timestamp_sql if with_fraction else f'left({timestamp_sql}, 15)'}, '{FILE_SUFFIX}')"
    )


class LandingFolder:
    """Writes, lists and reads landed files. A ``file_path`` is relative to the folder."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.folder = Folder(spark, location)

    def write(self, lines_df: DataFrame) -> list[str]:
        """Write rows of ``file_path``, ``line_text`` and optionally ``landed_at`` to files and return their paths.

        A single job writes all files to a hidden folder; each is then renamed into place and marked complete.
        A file's landing timestamp is the latest ``landed_at`` of its lines. Existing files are replaced, and their
        old content is archived under ``_replaced``. Embedded line feeds are converted to carriage returns, which
        JSON treats the same way.
        """
        attempt_id = uuid.uuid4().hex
        escaped_line_sql = (
            f"IF({_STARTS_WITH_BOM.format('line_text')}, ' ' || line_text, line_text)"
        )
        text_df = lines_df.selectExpr(
            rf"replace({escaped_line_sql}, '\n', '\r')", "file_path AS file"
        ).hint("rebalance", "file")
        _, timestamps = run_concurrently(
            self.spark,
            lambda: text_df.write.partitionBy("file").text(
                self.folder.locate(f"_incoming/{attempt_id}"), lineSep="\n"
            ),
            lambda: _get_landing_timestamps(lines_df),
        )
        temp_paths = {
            _validate_file_path(
                unquote(entry.name.removeprefix("file="))
            ): f"_incoming/{attempt_id}/{entry.name}"
            for entry in self.folder.entries(f"_incoming/{attempt_id}")
        }
        for file_path, temp_path in temp_paths.items():
            if self.folder.exists(file_path):
                self.folder.move(file_path, f"_replaced/{attempt_id}/{file_path}")
            timestamp_suffix = (
                f"/{_TIMESTAMP_MARKER}={timestamps[file_path]}"
                if file_path in timestamps
                else ""
            )
            self.folder.move(temp_path, file_path + timestamp_suffix)
            self.folder.write_text(f"{file_path}/{_SUCCESS_MARKER}", "")
        return sorted(temp_paths)

    def files(self, prefix: str = "", without: Collection[str] = ()) -> list[str]:
        """List the paths of complete files that start with ``prefix``, pruning folders that cannot match."""
        matching_paths = {
            path
            for path in self._walk("", prefix)
            if path and path.startswith(prefix) and path not in without
        }
        return sorted(filter(self.is_whole, matching_paths))

    def is_whole(self, file_path: str) -> bool:
        return self.folder.is_file(file_path) or self.folder.exists(
            f"{file_path}/{_SUCCESS_MARKER}"
        )

    def _walk(self, parent: str, prefix: str) -> Iterator[str]:
        for entry in self.folder.entries(parent):
            path = parent + entry.name
            if entry.name.startswith((_PART, f"{_TIMESTAMP_MARKER}=")):
                yield parent.removesuffix("/")
            elif entry.name.endswith(FILE_SUFFIX):
                yield path
            elif entry.is_folder and (
                path.startswith(prefix) or prefix.startswith(f"{path}/")
            ):
                yield from self._walk(f"{path}/", prefix)

    def read(self, file_paths: Sequence[str]) -> DataFrame:
        """Read the lines of the given files as ``file_path``, ``landed_at`` and ``line_text``."""
        patterns = [
            escape_glob(self.folder.locate(file_path)) for file_path in file_paths
        ]
        return self._with_lineage(
            self.spark.read.schema("value string")
            .options(**_READ_OPTIONS)
            .text(patterns)
        )

    def stream(self) -> DataFrame:
        """Stream lines from existing and new files, complete or not, each with its ``part`` (path and size)."""
        self.folder.create()
        reader = self.spark.readStream.options(
            **_READ_OPTIONS, **UNLIMITED_FILE_AGE_OPTIONS, ignoreMissingFiles="true"
        )
        file_name = F.col("_metadata.file_name")
        text_df = reader.text(self.folder.location).filter(
            file_name.endswith(FILE_SUFFIX) | file_name.startswith(_PART)
        )
        return self._with_lineage(
            text_df,
            "struct(_metadata.file_path AS path, _metadata.file_size AS size) AS part",
        )

    def _with_lineage(self, text_df: DataFrame, *extra_exprs: str) -> DataFrame:
        """Derive the file path and landing time from file metadata. Avoids regexes because it runs for every line."""
        root = f"/{self.folder.location.partition(':')[2].strip('/')}/"
        uri = "_metadata.file_path"
        decoded_path = F.expr(
            f"IF(contains({uri}, '%'), url_decode(replace({uri}, '+', '%2B')), {uri})"
        )
        relative_path = F.substr(decoded_path, F.instr(decoded_path, root) + len(root))
        path_timestamp_sql = f"try_cast(nullif(split_part(folder, '/{_TIMESTAMP_MARKER}=', 2), '') AS BIGINT)"
        micros_sql = f"coalesce({path_timestamp_sql}, unix_micros(_metadata.file_modification_time))"
        is_part_file = f"_metadata.file_name LIKE '{_PART}%'"
        is_escaped = (
            f"value LIKE ' %' AND {_STARTS_WITH_BOM.format('value')} AND {is_part_file}"
        )
        return text_df.withColumn(
            "folder", F.substring_index(relative_path, f"/{_PART}", 1)
        ).selectExpr(
            f"substring_index(folder, '/{_TIMESTAMP_MARKER}=', 1) AS file_path",
            f"TIMESTAMP_NTZ '{_EPOCH}' + {micros_sql} * INTERVAL '0.000001' SECOND AS landed_at",
            f"IF({is_escaped}, substr(value, 2), value) AS line_text",
            *extra_exprs,
        )


def _get_landing_timestamps(lines_df: DataFrame) -> dict[str, int]:
    """Return each file's latest ``landed_at`` in epoch microseconds, omitting files without one."""
    if "landed_at" not in lines_df.columns:
        return {}
    latest_df = lines_df.groupBy("file_path").agg(
        F.expr(microseconds_sql("max(landed_at)", since=_EPOCH)).alias("stamp")
    )
    return dict(latest_df.filter("stamp IS NOT NULL").collect())


def _validate_file_path(file_path: str) -> str:
    """Reject paths that would resolve outside the landing folder or that its readers would not find."""
    is_hidden = any(
        not segment or segment.startswith((".", "_", _PART, f"{_TIMESTAMP_MARKER}="))
        for segment in file_path.split("/")
    )
    # Hadoop cannot match a glob, even a fully escaped one, against a name containing a colon.
    is_unmatchable = ":" in file_path and escape_glob(file_path) != file_path
    if is_hidden or is_unmatchable:
        raise ValueError(f"{file_path!r} is not a valid name for a landed file")
    return file_path
