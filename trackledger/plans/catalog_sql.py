"""DuckDB reference queries for ``catalog``."""

from trackledger.plans.common_sql import (
    ATTRIBUTES,
    CURRENT_ROWS,
    END,
    HISTORY,
    START,
    rows_as_of,
    latest_per_key,
)

_TRACKS = f"(SELECT track_id, min({START}) AS first_seen, count(*) AS version_count FROM track_dim GROUP BY ALL)"

CURRENT_TRACK_CATALOG = f"""
SELECT track_sk, {ATTRIBUTES}, {START} AS current_since, first_seen, version_count
FROM {CURRENT_ROWS} JOIN {_TRACKS} USING (track_id)"""

DIMENSION_AS_OF = f"SELECT track_sk, {HISTORY} FROM {rows_as_of('2024-05-01 12:00:00')}"

POINT_IN_TIME_LOOKUP = f"""
SELECT record_no, id AS track_id, run_at, track_sk, version_number, d.popularity AS dim_popularity,
    CASE WHEN id IS NULL THEN 'no_id'
         WHEN first_seen IS NULL THEN 'unknown_track'
         WHEN track_sk IS NOT NULL THEN 'matched'
         WHEN run_at < first_seen THEN 'too_early'
         ELSE 'gap' END AS match_state
FROM track_records
LEFT JOIN {_TRACKS} t ON t.track_id = id
LEFT JOIN track_dim d ON d.track_id = id AND {START} <= run_at AND coalesce({END}, 'infinity') > run_at
QUALIFY row_number() OVER (PARTITION BY record_no ORDER BY {START} DESC, track_sk DESC) = 1"""

ALBUM_SUMMARY = f"""
SELECT album_id, album_name, album_type, popularity, totals.* EXCLUDE (album_id)
FROM {latest_per_key(CURRENT_ROWS, "album_id", START, "track_sk")}
JOIN (
    SELECT album_id, count(*) AS track_count, count(*) FILTER (is_explicit) AS explicit_tracks,
        count(nullif(preview_url, '')) AS preview_tracks, sum(duration_ms)::BIGINT AS total_duration_ms,
        list_unique(flatten(list(coalesce(all_artist_ids, []))))::BIGINT AS artist_count
    FROM {CURRENT_ROWS} GROUP BY album_id
) totals USING (album_id)"""

_LEVELS = {
    "type": ("year(album_release_date)", "month(album_release_date)", "album_type"),
    "month": ("year(album_release_date)", "month(album_release_date)", "NULL"),
    "year": ("year(album_release_date)", "NULL", "NULL"),
    "total": ("NULL", "NULL", "NULL"),
}
RELEASE_MONTH_ROLLUP = " UNION ALL".join(
    f"""
SELECT '{level}' AS level_name, {year}::INTEGER AS release_year, {month}::INTEGER AS release_month,
    {album_type}::VARCHAR AS album_type, count(*) AS track_count, count(DISTINCT album_id) AS album_count,
    avg(popularity) AS mean_popularity
FROM {CURRENT_ROWS} GROUP BY 1, 2, 3, 4"""
    for level, (year, month, album_type) in _LEVELS.items()
)
