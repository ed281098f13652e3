"""DuckDB SQL queries that reproduce the final results of the streaming jobs in ``records``."""

from trackledger.plans.common_sql import (
    END,
    RECORDS,
    OBSERVATIONS,
    START,
    VALIDITY,
    latest_per_key,
    filter_valid,
    build_scd2_versions,
)

STREAM_LATEST_TRACK_STATE = f"""
SELECT track_id, track_name, popularity, album_id, row_hash, first_seen, last_seen, record_count
FROM {latest_per_key(filter_valid(RECORDS), "track_id", "run_at", "record_no")}
JOIN (
    SELECT track_id, min(run_at) AS first_seen, max(run_at) AS last_seen, count(*) AS record_count
    FROM {filter_valid(RECORDS)} GROUP BY track_id
) USING (track_id)"""

STREAM_HISTORY_WITH_LATE_RECORDS = f"""
SELECT v.track_id, v.popularity, v.row_hash, {VALIDITY}, max(s.run_at) AS last_confirmed_at, count(*) AS run_count
FROM {build_scd2_versions(OBSERVATIONS, "track_id", "run_at", "row_hash")} v
JOIN {OBSERVATIONS} s ON s.track_id = v.track_id AND s.run_at >= {START} AND s.run_at < coalesce({END}, 'infinity')
GROUP BY ALL"""

STREAM_DEDUPLICATE_RECORDS = f"""
SELECT DISTINCT ON (run_at, track_id, row_hash) run_at, track_id, row_hash, popularity, duration_ms
FROM {filter_valid(RECORDS)}"""

STREAM_FEED_HEALTH_WINDOWS = f"""
SELECT window_start, window_start + INTERVAL 7 DAY AS window_end, album_type, count(*) AS record_count,
    count(*) FILTER (NOT is_valid) AS invalid_count, count(*) - count(nullif(preview_url, '')) AS no_preview_count,
    avg(popularity) AS mean_popularity
FROM (SELECT *, (run_at::DATE - unnest(range(7))::INTEGER)::TIMESTAMP AS window_start FROM {RECORDS})
GROUP BY ALL"""
