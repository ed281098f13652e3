"""Test writing and reading WARC archives, using synthetic pages."""

import base64
import gzip
import hashlib
from datetime import datetime

import pytest
from pyspark.errors import PythonException

from tests.llm.corpus import (
    generate_text,
    create_partitioned_df,
    add_conflicting_columns,
)
from tests.support import SimulatedCrash, stop
from trackledger.llm.warc import (
    ArchiveLayout,
    index_archive,
    read_archive,
    write_archive,
)
from trackledger.llm.warc_records import read_pages
from trackledger.sources.filesystem import Folder

PAGES_SCHEMA = "page_id bigint, url string, html string"
WHEN = datetime(2024, 5, 6, 7, 8, 9)
SMALL_LAYOUT = ArchiveLayout(file_bytes=4000, min_shards=3)
ROWS = [
    (
        n,
        f"https://example.org/{n * 7 % 50:02d}",
        f"<p>{generate_text(n % 30)}</p>\r\n\r\nWARC/1.1",
    )
    for n in range(50)
]


def read_warc_files(archive_dir):
    return {
        path.name: path.read_bytes() for path in sorted(archive_dir.glob("*.warc.gz"))
    }


def digest(html):
    return base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("archive") / "a b%20é"
    return (
        archive_dir,
        write_archive(
            create_partitioned_df(spark, ROWS, PAGES_SCHEMA),
            str(archive_dir),
            WHEN,
            SMALL_LAYOUT,
        ).collect(),
    )


def test_pages_round_trip_and_duplicate_payloads_reference_max_page_id(spark, archive):
    max_id_by_html = {html: page_id for page_id, _, html in ROWS}
    index_df = index_archive(spark, str(archive[0]))
    assert sorted(
        index_df.select(
            "page_id", "url", "payload_bytes", "payload_digest", "refers_to"
        ).collect()
    ) == [
        (
            page_id,
            url,
            len(html.encode()),
            digest(html),
            None if max_id_by_html[html] == page_id else max_id_by_html[html],
        )
        for page_id, url, html in ROWS
    ]
    responses = (
        read_archive(spark, str(archive[0]))
        .filter("record_type = 'response'")
        .collect()
    )
    assert {
        bytes(row.payload).decode(): row.page_id for row in responses
    } == max_id_by_html


def test_files_are_sorted_rolled_by_size_and_listed_in_manifest(archive):
    archive_dir, manifest = archive
    files = read_warc_files(archive_dir)
    assert {row.file: (row.bytes, row.sha256) for row in manifest} == {
        name: (len(data), hashlib.sha256(data).hexdigest())
        for name, data in files.items()
    }
    assert max(map(len, files.values())) <= SMALL_LAYOUT.file_bytes
    assert (
        max(row.part for row in manifest) > 0 and max(row.shard for row in manifest) > 0
    )
    assert all(
        gzip.decompress(data).startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n")
        for data in files.values()
    )
    urls = [
        page["url"]
        for name in files
        for page in read_pages((archive_dir / name).open("rb"))
    ]
    assert urls == sorted(url for _, url, _ in ROWS)


def test_write_is_atomic_and_deterministic(spark, archive, tmp_path, monkeypatch):
    pages_df = create_partitioned_df(spark, reversed(ROWS), PAGES_SCHEMA, files=5)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Folder, "move", stop)
        write_archive(pages_df, str(tmp_path), WHEN, SMALL_LAYOUT)
    with pytest.raises(FileNotFoundError):
        read_archive(spark, str(tmp_path))

    write_archive(pages_df, str(tmp_path), WHEN, SMALL_LAYOUT)
    assert read_warc_files(tmp_path) == read_warc_files(archive[0])
    with pytest.raises(FileExistsError):
        write_archive(pages_df, str(tmp_path), WHEN, SMALL_LAYOUT)

    corrupt_file = next(tmp_path.glob("*.warc.gz"))
    corrupt_file.write_bytes(
        gzip.compress(
            gzip.decompress(corrupt_file.read_bytes()).replace(b"200 OK", b"200 KO")
        )
    )
    with pytest.raises(PythonException, match="damaged record"):
        read_archive(spark, str(tmp_path)).collect()


def test_writes_one_record_per_row_for_null_duplicate_empty_and_large_payloads(
    spark, tmp_path
):
    large_payload = generate_text(1, lines=2000)
    rows = [
        (1, None, None),
        (2, "", ""),
        (None, "a\r\nb: c", large_payload),
        (3, "u", large_payload),
        (3, "u", large_payload),
    ]
    write_archive(
        add_conflicting_columns(
            create_partitioned_df(spark, rows, PAGES_SCHEMA), "key", "shard"
        ),
        str(tmp_path),
        WHEN,
        SMALL_LAYOUT,
        1,
    )
    index_rows = (
        index_archive(spark, str(tmp_path)).orderBy("page_id", "record_type").collect()
    )
    assert [
        (row.page_id, row.url, row.record_type, row.refers_to, row.payload_bytes)
        for row in index_rows
    ] == [
        (None, "a%0D%0Ab:%20c", "revisit", 3, len(large_payload.encode())),
        (1, "about:blank", "response", None, 0),
        (2, "about:blank", "response", None, 0),
        (3, "u", "response", None, len(large_payload.encode())),
        (3, "u", "revisit", 3, len(large_payload.encode())),
    ]
    assert len({row.record_id for row in index_rows}) == len(rows)


def test_empty_input_writes_empty_archive(spark, tmp_path):
    assert (
        write_archive(
            spark.createDataFrame([], PAGES_SCHEMA), str(tmp_path), WHEN
        ).collect()
        == []
    )
    assert read_archive(spark, str(tmp_path)).collect() == []
