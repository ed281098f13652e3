"""DuckDB reference queries for ``backfill``."""

from trackledger.plans.common_sql import (
    ATTRIBUTES,
    HISTORY,
    OBSERVATIONS,
    VALIDITY,
    album_popularity,
    latest_valid_responses,
    integer,
    latest_per_key,
    parse,
    text,
    build_scd2_versions,
)

BACKFILL_TRACK_HISTORY = f"""
SELECT row_number() OVER (ORDER BY track_id, run_at) AS track_sk, {HISTORY}
FROM {build_scd2_versions(OBSERVATIONS, "track_id", "run_at", "row_hash")}"""

BACKFILL_TRACKING_ALL_ATTRIBUTES = f"""
SELECT {ATTRIBUTES}, {VALIDITY},
    coalesce(row_hash = lag(row_hash) OVER (PARTITION BY track_id ORDER BY run_at), false) AS missed_by_hash
FROM {build_scd2_versions(OBSERVATIONS, "track_id", "run_at", ATTRIBUTES)}"""

_ALBUM_ATTRIBUTES = "album_name, release_date, album_type, popularity"
_ALBUM_OBSERVATIONS = f"""(
    SELECT album_id, run_at, {text("doc", "name")} AS album_name, {text("doc", "release_date")} AS release_date,
        {text("doc", "album_type")} AS album_type, {album_popularity("doc")} AS popularity
    FROM {latest_valid_responses("album_details")})"""
ALBUM_HISTORY = f"""
SELECT album_id, {_ALBUM_ATTRIBUTES}, {VALIDITY} FROM {build_scd2_versions(_ALBUM_OBSERVATIONS, "album_id", "run_at", _ALBUM_ATTRIBUTES)}"""

_CREDITS = """(
    SELECT record_no, run_at, place, artist.id AS artist_id, artist.name AS artist_name
    FROM (SELECT *, unnest(artists) AS artist, generate_subscripts(artists, 1) AS place FROM track_records)
    WHERE artist_id IS NOT NULL AND artist_name IS NOT NULL)"""
ARTIST_NAME_HISTORY = f"""
SELECT artist_id, artist_name, {VALIDITY}
FROM {build_scd2_versions(latest_per_key(_CREDITS, "artist_id, run_at", "record_no", "place"), "artist_id", "run_at", "artist_name")}"""

_EVENTS = f"(SELECT *, {integer(parse('props'), 'k')} AS k FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL)"
_EVENT_OBSERVATIONS = latest_per_key(
    _EVENTS, "user_id, ts", "event_id", "event_type", "k"
)
EVENT_STATE_HISTORY = f"""
SELECT user_id, event_type, k, {VALIDITY}
FROM {build_scd2_versions(_EVENT_OBSERVATIONS, "user_id", "ts", "event_type, k", "INTEGER")}"""
