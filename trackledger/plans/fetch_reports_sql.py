"""DuckDB SQL equivalents of the ``fetch_reports`` queries."""

from trackledger.plans.common_sql import (
    CURRENT_ROWS,
    FETCHED_ALBUMS,
    LISTED_ALBUMS,
    LISTED_ITEMS,
    START,
    date,
    integer,
    items,
    latest_per_key,
    text,
    valid_responses,
)

RUN_OUTCOME_REPORT = f"""
SELECT run_at, coalesce(found, 0) AS albums_found, coalesce(fetched, 0) AS albums_fetched,
    coalesce(objects, 0)::BIGINT AS tracks_fetched,
    CASE WHEN run_at NOT IN (SELECT run_at FROM {valid_responses("release_pages")}) THEN 'failed'
         WHEN albums_fetched < albums_found THEN 'incomplete'
         WHEN tracks_fetched = 0 THEN 'empty'
         ELSE 'complete' END AS outcome
FROM (SELECT DISTINCT run_at FROM release_pages)
LEFT JOIN (SELECT run_at, count(*) AS found FROM {LISTED_ALBUMS} GROUP BY ALL) USING (run_at)
LEFT JOIN (
    SELECT run_at, count(*) AS fetched, sum(len([t FOR t IN tracks IF json_type(t) = 'OBJECT'])) AS objects
    FROM {FETCHED_ALBUMS} GROUP BY run_at
) USING (run_at)"""

NEWEST_ALBUMS_PER_RUN = f"""
SELECT run_at,
    (row_number() OVER (PARTITION BY run_at ORDER BY release_date DESC NULLS LAST, album_id))::INTEGER AS place,
    album_id, release_date
FROM (SELECT run_at, album_id, max({date("item", "release_date")}) AS release_date FROM {LISTED_ITEMS} GROUP BY ALL)
QUALIFY place <= 5"""


def _response_status_sql(table: str) -> str:
    join_condition = "r.run_at = l.run_at AND r.album_id = l.album_id"
    return f"""CASE WHEN EXISTS (FROM {valid_responses(table)} r WHERE {join_condition}) THEN 'ok'
        WHEN EXISTS (FROM {table} r WHERE {join_condition}) THEN 'unusable' ELSE 'absent' END"""


ALBUM_FETCH_GAPS = f"""
SELECT *, (
    SELECT min(d.run_at)
    FROM {valid_responses("album_details")} d JOIN {valid_responses("album_track_pages")} p USING (run_at, album_id)
    WHERE d.album_id = g.album_id AND d.run_at > g.run_at
) AS recovered_at
FROM (
    SELECT *, {_response_status_sql("album_details")} AS details_state, {_response_status_sql("album_track_pages")} AS tracks_state FROM {LISTED_ALBUMS} l
) g
WHERE details_state <> 'ok' OR tracks_state <> 'ok'"""

_PAGES = f"""(
    SELECT *, {items("doc", "items")} AS tracks, {integer("doc", "total")} AS items_total
    FROM {valid_responses("album_track_pages")})"""

TRUNCATED_TRACK_LISTS = f"""
SELECT album_id, run_at, len(tracks)::INTEGER AS items_received, items_total,
    items_total - items_received AS items_missing, {text("doc", "next")} AS next_url
FROM {latest_per_key(_PAGES, "album_id", "run_at", "response_id")}
WHERE items_total > len(tracks)"""

_COMPLETE_PAGES = latest_per_key(
    f"(FROM {_PAGES} WHERE items_total = len(tracks))",
    "album_id",
    "run_at",
    "response_id",
)
TRACKS_DROPPED_FROM_ALBUMS = f"""
SELECT track_id, track_sk, track_name, album_id, run_at AS checked_at
FROM {CURRENT_ROWS} JOIN {_COMPLETE_PAGES} USING (album_id)
WHERE {START} < run_at AND NOT list_contains([{text("t", "id")} FOR t IN tracks], track_id)"""

ALBUM_LISTING_STREAKS = f"""
WITH runs AS (
    SELECT run_at, lag(run_at) OVER (ORDER BY run_at) AS run_before
    FROM (SELECT DISTINCT run_at FROM {valid_responses("release_pages")})
),
listings AS (
    SELECT album_id, run_at,
        coalesce(run_before <> lag(run_at) OVER (PARTITION BY album_id ORDER BY run_at), true) AS opens
    FROM {LISTED_ALBUMS} JOIN runs USING (run_at)
)
SELECT album_id, streak_no, min(run_at) AS first_run_at, max(run_at) AS last_run_at, count(*) AS run_count,
    max(run_at) = (SELECT max(run_at) FROM runs) AS is_ongoing
FROM (SELECT *, (sum(opens::INTEGER) OVER (PARTITION BY album_id ORDER BY run_at))::INTEGER AS streak_no FROM listings)
GROUP BY album_id, streak_no"""
