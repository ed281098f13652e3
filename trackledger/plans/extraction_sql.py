"""DuckDB SQL equivalents of the ``extraction`` queries."""

from trackledger.plans.common_sql import (
    ATTRIBUTES,
    FETCHED_ALBUMS,
    HISTORY,
    album_popularity,
    boolean,
    flatten_json,
    integer,
    latest_per_key,
    filter_valid,
    text,
)
from trackledger.plans.merging_sql import merged

_ITEMS = f"""(
    FROM (SELECT *, unnest(tracks) AS item, generate_subscripts(tracks, 1) - 1 AS item_pos FROM {FETCHED_ALBUMS})
    WHERE json_type(item) = 'OBJECT')"""

EXTRACT_ENRICHED_TRACKS = f"""
SELECT run_at, requested_album_id, item_pos::INTEGER AS item_pos,
    {text("item", "id")} AS track_id, {text("item", "name")} AS track_name,
    {integer("item", "duration_ms")} AS duration_ms, {boolean("item", "explicit")} AS is_explicit,
    {text("item", "preview_url")} AS preview_url, {text("item", "artists[0].id")} AS primary_artist_id,
    {text("details", "id")} AS album_id, {text("details", "name")} AS album_name,
    {text("details", "release_date")} AS release_date, {text("details", "album_type")} AS album_type,
    {album_popularity("details")} AS popularity
FROM {_ITEMS}"""

LAND_TRACK_FILES = """
SELECT strftime(run_at, 'raw/tracks/tracks_%Y%m%d_%H%M%S.jsonl') AS file_path,
    id, name, duration_ms, explicit, popularity, preview_url,
    album.id AS album_id, album.name AS album_name, album.release_date AS release_date, album.album_type AS album_type,
    [a.id FOR a IN artists] AS artist_ids, [a.name FOR a IN artists] AS artist_names
FROM track_records"""

_ENRICHED = f"""(
    SELECT run_at AS loaded_at, json_object(
        'id', item.id, 'name', item.name, 'duration_ms', item.duration_ms, 'explicit', item.explicit,
        'preview_url', item.preview_url, 'artists', item.artists, 'album', details,
        'popularity', if(json_type(details, '$.popularity') IS NULL, '0'::JSON, details.popularity)
    )::VARCHAR AS payload
    FROM {_ITEMS})"""
_DEDUPLICATED = latest_per_key(
    filter_valid(flatten_json(_ENRICHED, "payload")),
    "track_id, loaded_at",
    *ATTRIBUTES.split(","),
)
DAILY_RUN_END_TO_END = f"SELECT {HISTORY} FROM {merged(_DEDUPLICATED)}"
