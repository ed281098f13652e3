"""DuckDB SQL equivalents of the ``rechecks`` jobs."""

from trackledger.plans.common_sql import (
    ATTRIBUTES,
    END,
    START,
    boolean,
    integer,
    items,
    latest_per_key,
    text,
    valid_responses,
)

_PAGES = f"""(
    SELECT run_at, album_id, page_offset, {items("doc", "items")} AS elements, {integer("doc", "total")} AS total
    FROM {latest_per_key(valid_responses("album_recheck_pages"), "run_at, album_id, page_offset", "response_id")})"""
_COMPLETE_PAGES = f"""(
    FROM (
        SELECT *, sum(len(elements)) OVER whole AS items_total, count(*) OVER whole AS page_count,
            sum(len(elements)) OVER (PARTITION BY run_at, album_id ORDER BY page_offset) - len(elements) AS earlier
        FROM {_PAGES}
        WINDOW whole AS (PARTITION BY run_at, album_id)
    )
    QUALIFY bool_and(page_offset = earlier AND total IS NOT DISTINCT FROM items_total)
        OVER (PARTITION BY run_at, album_id))"""
_ITEMS = f"""(
    SELECT *, {text("item", "id")} AS track_id
    FROM (
        SELECT *, unnest(elements) AS item, page_offset + generate_subscripts(elements, 1) - 1 AS item_pos
        FROM {_COMPLETE_PAGES}
    )
    WHERE json_type(item) = 'OBJECT')"""

ASSEMBLE_PAGED_TRACK_LISTS = f"""
SELECT run_at, album_id, item_pos::INTEGER AS item_pos, items_total::INTEGER AS items_total,
    page_count::INTEGER AS page_count, track_id, {text("item", "name")} AS track_name,
    {integer("item", "duration_ms")} AS duration_ms, {boolean("item", "explicit")} AS is_explicit,
    {text("item", "preview_url")} AS preview_url, {text("item", "artists[0].id")} AS primary_artist_id
FROM {_ITEMS}"""

CLOSE_DROPPED_TRACKS = f"""
WITH tracks AS (
    FROM {latest_per_key("track_dim", "track_id", START, "track_sk")}
    JOIN (
        SELECT track_id, greatest(max({START}), max({END})) AS settled_at, bool_or(is_current_flag) AS was_open,
            coalesce(max(version_number), 0) AS highest
        FROM track_dim GROUP BY track_id
    ) USING (track_id)
),
seen AS (
    SELECT t.*, c.run_at, i.track_id IS NOT NULL AS is_listed
    FROM tracks t
    JOIN (SELECT DISTINCT run_at, album_id FROM {_COMPLETE_PAGES}) c
        ON c.album_id = t.album_id AND c.run_at > settled_at
    LEFT JOIN (SELECT DISTINCT run_at, album_id, track_id FROM {_ITEMS}) i
        ON i.run_at = c.run_at AND i.album_id = t.album_id AND i.track_id = t.track_id
),
turns AS MATERIALIZED (
    FROM seen QUALIFY is_listed <> coalesce(lag(is_listed) OVER (PARTITION BY track_id ORDER BY run_at), was_open)
)
SELECT {ATTRIBUTES}, row_hash, {START}, coalesce(left_at, {END}) AS {END},
    is_current_flag AND left_at IS NULL AS is_current_flag, version_number
FROM track_dim
LEFT JOIN (SELECT track_id, true AS is_current_flag, min(run_at) AS left_at FROM turns GROUP BY track_id)
    USING (track_id, is_current_flag)
UNION ALL
SELECT {ATTRIBUTES}, row_hash, run_at, lead(run_at) OVER chain, lead(run_at) OVER chain IS NULL,
    (highest + count(*) FILTER (is_listed) OVER chain)::SMALLINT
FROM turns
WINDOW chain AS (PARTITION BY track_id ORDER BY run_at)
QUALIFY is_listed"""
