"""Track attributes and the metadata columns of an SCD Type 2 dimension."""

from __future__ import annotations

from typing import NamedTuple


class Attribute(NamedTuple):
    """A dimension column and the path of its source field.

    A ``{}`` in ``member`` is an array index placeholder: several elements are read into an array column.
    """

    name: str
    type: str
    member: str
    limit: int | None = None


ATTRIBUTES = (
    Attribute("track_id", "string", "id", limit=32),
    Attribute("track_name", "string", "name", limit=255),
    Attribute("duration_ms", "int", "duration_ms"),
    Attribute("is_explicit", "boolean", "explicit"),
    Attribute("popularity", "int", "popularity"),
    Attribute("preview_url", "string", "preview_url", limit=1024),
    Attribute("album_id", "string", "album.id", limit=32),
    Attribute("album_name", "string", "album.name", limit=255),
    Attribute("album_release_date", "date", "album.release_date"),
    Attribute("album_type", "string", "album.album_type", limit=50),
    Attribute("primary_artist_id", "string", "artists[0].id", limit=32),
    Attribute("primary_artist_name", "string", "artists[0].name", limit=255),
    Attribute("all_artist_ids", "array<string>", "artists[{}].id"),
    Attribute("all_artist_names", "array<string>", "artists[{}].name"),
)
ATTRIBUTE_NAMES = tuple(attribute.name for attribute in ATTRIBUTES)

# Maximum number of artists per track in the two array attributes.
MAX_LISTED_ARTISTS = 3

# A change in any of these attributes creates a new version. They are hashed in this order.
TRACKED_COLUMNS = (
    "track_name",
    "duration_ms",
    "is_explicit",
    "popularity",
    "preview_url",
    "album_id",
    "primary_artist_id",
)
UNTRACKED_COLUMNS = tuple(
    name for name in ATTRIBUTE_NAMES if name not in ("track_id", *TRACKED_COLUMNS)
)

# A version is valid over the half-open interval [start, end). An open version has a null end.
EFFECTIVE_START = "effective_start_timestamp"
END = "effective_end_timestamp"
CURRENT_FLAG = "is_current_flag"
VERSION_NUMBER = "version_number"
VALIDITY = (EFFECTIVE_START, END, CURRENT_FLAG, VERSION_NUMBER)

# All columns of a version except the surrogate key and audit timestamps.
HISTORY_COLUMNS = (*ATTRIBUTE_NAMES, "row_hash", *VALIDITY)


class DimensionKeys(NamedTuple):
    """Key columns of a dimension: the business key identifies an entity, the surrogate key one of its versions."""

    business: str
    surrogate: str


TRACK_KEYS = DimensionKeys(business="track_id", surrogate="track_sk")
