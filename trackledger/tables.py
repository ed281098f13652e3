"""Schema definitions for the feed inputs and the core warehouse tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from trackledger.model import (
    ATTRIBUTES,
    END,
    CURRENT_FLAG,
    EFFECTIVE_START,
    VERSION_NUMBER,
)


@dataclass(frozen=True)
class Table:
    """A table definition: its name, columns with their SQL types, and constraints that every write must satisfy."""

    namespace: str
    name: str
    columns: Mapping[str, str]
    required: Sequence[str] = ()
    limits: Mapping[str, int] = field(default_factory=dict)
    partition_by: str | None = None
    surrogate_key: str | None = None

    @property
    def path(self) -> str:
        return f"{self.namespace}/{self.name}"

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{name} {sql_type}" for name, sql_type in self.columns.items()
        )


ATTRIBUTE_COLUMNS = {attribute.name: attribute.type for attribute in ATTRIBUTES}
ATTRIBUTE_LIMITS = {
    attribute.name: attribute.limit for attribute in ATTRIBUTES if attribute.limit
}
VALIDITY_COLUMNS = {
    EFFECTIVE_START: "timestamp_ntz",
    END: "timestamp_ntz",
    CURRENT_FLAG: "boolean",
    VERSION_NUMBER: "smallint",
}
LINEAGE_COLUMNS = {"file_path": "string", "loaded_at": "timestamp_ntz"}
RECORD_FIELDS = {
    "id": "string",
    "name": "string",
    "duration_ms": "int",
    "explicit": "boolean",
    "popularity": "int",
    "preview_url": "string",
    "album": "struct<id:string,name:string,release_date:string,album_type:string>",
    "artists": "array<struct<id:string,name:string>>",
}
_RESPONSE_COLUMNS = {
    "response_id": "bigint",
    "run_at": "timestamp_ntz",
    "http_status": "int",
    "body": "string",
}

RELEASE_PAGES = Table("feed", "release_pages", _RESPONSE_COLUMNS)
ALBUM_DETAILS = Table(
    "feed", "album_details", {**_RESPONSE_COLUMNS, "album_id": "string"}
)
ALBUM_TRACK_PAGES = Table(
    "feed", "album_track_pages", {**_RESPONSE_COLUMNS, "album_id": "string"}
)
ALBUM_RECHECK_PAGES = Table(
    "feed", "album_recheck_pages", {**ALBUM_TRACK_PAGES.columns, "page_offset": "int"}
)
TRACK_RECORDS = Table(
    "feed",
    "track_records",
    {"record_no": "bigint", "run_at": "timestamp_ntz", **RECORD_FIELDS},
)
LANDED_LINES = Table(
    "feed",
    "landed_lines",
    {
        "file_path": "string",
        "line_pos": "bigint",
        "line_text": "string",
        "landed_at": "timestamp_ntz",
    },
)

TRACKS_STAGING = Table(
    "staging",
    "tracks_staging",
    {"raw_track_data": "string", **LINEAGE_COLUMNS},
    required=("file_path", "loaded_at"),
    limits={"file_path": 1024},
)
# ``loaded_at`` is the effective start of versions created from the file. It is null in logs written by other programs.
LOAD_LOG = Table(
    "staging",
    "load_log",
    {
        "file_path": "string",
        "step_name": "string",
        "outcome": "string",
        "logged_at": "timestamp_ntz",
    }
    | LINEAGE_COLUMNS,
    required=("file_path", "step_name", "outcome", "logged_at"),
)

# Partition by the current flag so that a merge rewrites the current partition and only appends to the historical one.
TRACK_DIM = Table(
    "dimensions",
    "track_dim",
    {
        "track_sk": "bigint",
        **ATTRIBUTE_COLUMNS,
        "row_hash": "string",
        **VALIDITY_COLUMNS,
        "created_at": "timestamp_ntz",
        "updated_at": "timestamp_ntz",
    },
    required=("track_sk", "track_id", "row_hash", EFFECTIVE_START, CURRENT_FLAG),
    limits={**ATTRIBUTE_LIMITS, "row_hash": 64},
    partition_by=CURRENT_FLAG,
    surrogate_key="track_sk",
)

SKIPPED_FILES = Table(
    "rejects",
    "skipped_files",
    {**LINEAGE_COLUMNS, "broken_line": "string", "occurrences": "bigint"},
)
QUARANTINE = Table(
    "rejects",
    "quarantine",
    {
        **LINEAGE_COLUMNS,
        "raw_track_data": "string",
        "reason": "string",
        "attribute": "string",
    },
    required=("reason", "attribute"),
)
STALE_RECORDS = Table(
    "rejects",
    "stale_records",
    {**LINEAGE_COLUMNS, **ATTRIBUTE_COLUMNS, "row_hash": "string"},
)
