"""DuckDB SQL equivalent of the final output of ``enrichment``."""

from trackledger.plans.common_sql import (
    album_popularity,
    latest_valid_responses,
    integer,
    items,
    text,
)

STREAM_ENRICH_TRACKS = f"""
SELECT run_at, album_id, {text("item", "id")} AS track_id, {text("item", "name")} AS track_name,
    {integer("item", "duration_ms")} AS duration_ms, {text("doc", "name")} AS album_name,
    {album_popularity("doc")} AS popularity
FROM {latest_valid_responses("album_details")}
JOIN (
    SELECT run_at, album_id, unnest(tracks) AS item, generate_subscripts(tracks, 1) AS place
    FROM (SELECT *, {items("doc", "items")} AS tracks FROM {latest_valid_responses("album_track_pages")})
) USING (run_at, album_id)
WHERE track_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY run_at, album_id, track_id ORDER BY place DESC) = 1"""
