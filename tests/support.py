"""Helpers for building small test tables and comparing results. All test records are synthetic."""

import json
import math
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from trackledger import tables
from trackledger.plans.backfill import EVENTS
from trackledger.settings import BROADCAST_KEYS, HOT_KEY_ROWS

# Force large-scale code paths on small tables: hot keys, many partitions and no automatic broadcast joins.
LARGE_SCALE_CONF = {
    HOT_KEY_ROWS.name: "9",
    BROADCAST_KEYS.name: "40",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

EXPORTED_TABLES = {
    table.name: table
    for table in (
        tables.RELEASE_PAGES,
        tables.ALBUM_DETAILS,
        tables.ALBUM_TRACK_PAGES,
        tables.ALBUM_RECHECK_PAGES,
        tables.TRACK_RECORDS,
        tables.LANDED_LINES,
        tables.TRACKS_STAGING,
        tables.LOAD_LOG,
        tables.TRACK_DIM,
        EVENTS,
    )
}

_ARROW_TYPES = {
    "string": pa.string(),
    "boolean": pa.bool_(),
    "smallint": pa.int16(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
    tables.RECORD_FIELDS["album"]: pa.struct(
        dict.fromkeys(("id", "name", "release_date", "album_type"), pa.string())
    ),
    tables.RECORD_FIELDS["artists"]: pa.list_(
        pa.struct(dict.fromkeys(("id", "name"), pa.string()))
    ),
}
_DUCKDB_TYPES = {
    "string": "VARCHAR",
    "int": "INTEGER",
    "timestamp_ntz": "TIMESTAMP",
    "array<string>": "VARCHAR[]",
}


def day(day_of_month, month=1):
    """Return midnight on the given day in 2024."""
    return datetime(2024, month, day_of_month)


def record(track_id="t1", **members):
    """Build a valid track record, with ``members`` overriding the default fields."""
    return {
        "id": track_id,
        "name": "One",
        "duration_ms": 1000,
        "explicit": False,
        "popularity": 5,
        "preview_url": None,
        "album": {
            "id": "a1",
            "name": "First",
            "release_date": "2024-01-05",
            "album_type": "album",
        },
        "artists": [{"id": "r1", "name": "R One"}],
        **members,
    }


def payload(track_id="t1", **members):
    return json.dumps(record(track_id, **members))


def create_arrow_table(table, rows):
    """Build an Arrow table from row dicts using the schema of ``table``. Missing columns are null."""
    return pa.Table.from_pylist(
        rows,
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in table.columns.items()}),
    )


def create_df(spark, table, rows):
    return spark.createDataFrame(create_arrow_table(table, rows), table.ddl)


def write_export(export_dir, **rows_by_table):
    """Append one Parquet file to each given table, creating it if needed, and return the export directory."""
    for name, rows in rows_by_table.items():
        table_dir = Path(export_dir) / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            create_arrow_table(EXPORTED_TABLES[name], rows),
            table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
        )
    return str(export_dir)


def run_sql(sql, data_dir):
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        file_pattern = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{file_pattern}'")
    return connection.sql(sql)


def _sort_rows(rows):
    return sorted(
        rows,
        key=lambda row: [
            f"{value:.6e}" if isinstance(value, float) else repr(value) for value in row
        ],
    )


def values(df, *columns):
    """Collect a DataFrame, or the selected columns, as tuples sorted by their string representation."""
    return _sort_rows(
        tuple(row) for row in (df.selectExpr(*columns) if columns else df).collect()
    )


def assert_matches_sql(result_df, sql, data_dir, ignored_columns=()):
    """Assert that the schema and rows, including duplicates, match the SQL result. Values in ``ignored_columns`` may differ."""
    expected = run_sql(sql, data_dir)
    assert [
        (name, _DUCKDB_TYPES.get(dtype, dtype.upper()))
        for name, dtype in result_df.dtypes
    ] == [(name, str(dtype)) for name, dtype in zip(expected.columns, expected.types)]
    compared_indices = [
        i for i, name in enumerate(result_df.columns) if name not in ignored_columns
    ]
    expected_rows = _sort_rows(
        tuple(row[i] for i in compared_indices) for row in expected.fetchall()
    )
    actual_rows = values(result_df.drop(*ignored_columns))
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"found {actual_row}, wanted {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _values_match(found, wanted):
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted


def land(landing, **files):
    """Write files to the landing zone under raw/tracks. Pass each file as ``name=(landed_at, *lines)``."""
    rows = [
        {
            "file_path": f"raw/tracks/{name}.jsonl",
            "line_text": line,
            "landed_at": landed_at,
        }
        for name, (landed_at, *lines) in files.items()
        for line in lines
    ]
    landing.write(create_df(landing.spark, tables.LANDED_LINES, rows))


@contextmanager
def unreadable(paths):
    """Temporarily overwrite the files with null bytes so that any job that reads one fails."""
    original_contents = {path: path.read_bytes() for path in paths}
    for path, data in original_contents.items():
        path.write_bytes(bytes(len(data)))
    try:
        yield
    finally:
        for path, data in original_contents.items():
            path.write_bytes(data)


class SimulatedCrash(Exception):
    """Raised to simulate a crash in tests."""


def stop(*_, **__):
    raise SimulatedCrash
