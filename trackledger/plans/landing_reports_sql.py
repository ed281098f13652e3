"""DuckDB SQL equivalents of the reports in ``landing_reports``."""

from trackledger.plans.common_sql import (
    CURRENT_ROWS,
    LINES,
    MERGED_FILES,
    START,
    flatten_json,
    is_blank,
)
from trackledger.plans.merging_sql import LANDED_OBSERVATIONS

FILE_LOAD_REPORT = f"""
SELECT file_path, max(landed_at) AS load_time, count(*) AS line_count, count(*) FILTER (is_blank) AS blank_lines,
    count(*) FILTER (is_broken) AS broken_lines, min(line_pos) FILTER (is_broken) AS first_broken_pos,
    if(bool_or(is_broken), 'skipped', 'loaded') AS status,
    if(bool_or(is_broken), 0, count(*) FILTER (NOT is_blank)) AS rows_loaded,
    if(bool_or(is_broken), 0, count(*) FILTER (NOT is_blank AND NOT is_valid)) AS invalid_records
FROM {flatten_json(LINES, "line_text")}
GROUP BY file_path"""

PENDING_LANDED_FILES = f"""
SELECT *,
    CASE WHEN file_path IN (SELECT file_path FROM load_log WHERE step_name = 'copy' AND outcome = 'ok') THEN 'copied'
         WHEN file_path IN (SELECT file_path FROM load_log) THEN 'waiting'
         ELSE 'unlogged' END AS state,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM load_log) l WHERE l.file_path = f.file_path AND outcome = 'failed')
        AS failed_attempts,
    (row_number() OVER (ORDER BY load_time, file_path))::INTEGER AS queue_pos
FROM (
    SELECT file_path, loaded_at AS load_time, count(*) FILTER (NOT is_blank) AS line_count FROM {LINES} GROUP BY ALL
) f
WHERE file_path NOT IN {MERGED_FILES}"""

DUPLICATE_LANDED_FILES = f"""
SELECT file_path, load_time,
    first_value(file_path) OVER (PARTITION BY content ORDER BY load_time, file_path) AS original_path,
    len(content) AS line_count
FROM (
    SELECT file_path, loaded_at AS load_time, list(line_text ORDER BY line_text) AS content
    FROM {LINES} WHERE NOT is_blank GROUP BY ALL
)
QUALIFY file_path <> original_path"""

RECONCILE_STAGING_WITH_LANDING = f"""
SELECT file_path, loaded_at, len(staged) AS staged_lines, len(landed) AS landed_lines,
    CASE WHEN landed IS NULL THEN 'gone' WHEN landed = staged THEN 'matches' ELSE 'differs' END AS status
FROM (
    SELECT file_path, loaded_at,
        coalesce(list(raw_track_data ORDER BY raw_track_data) FILTER (NOT {is_blank("raw_track_data")}), []) AS staged
    FROM tracks_staging GROUP BY ALL
)
LEFT JOIN (
    SELECT file_path, coalesce(list(line_text ORDER BY line_text) FILTER (NOT is_blank), []) AS landed
    FROM {LINES} GROUP BY ALL
) USING (file_path)"""

BACKLOG_CHANGE_COUNTS = f"""
WITH sightings AS MATERIALIZED (
    SELECT track_id, loaded_at, s.row_hash, c.row_hash AS stored_hash,
        coalesce(loaded_at <= {START}, false) AS is_behind
    FROM {LANDED_OBSERVATIONS} s LEFT JOIN {CURRENT_ROWS} c USING (track_id)
),
judged AS (
    SELECT s.loaded_at,
        CASE WHEN coalesce(before.row_hash, s.stored_hash) = s.row_hash THEN 'unchanged'
             WHEN s.is_behind THEN 'stale'
             WHEN coalesce(before.row_hash, s.stored_hash) IS NOT NULL THEN 'changed'
             WHEN s.track_id IN (SELECT track_id FROM track_dim) THEN 'orphan'
             ELSE 'new' END AS state
    FROM sightings s
    ASOF LEFT JOIN (FROM sightings WHERE NOT is_behind) before
        ON s.track_id = before.track_id AND s.loaded_at > before.loaded_at
)
SELECT loaded_at, count(*) FILTER (state = 'new') AS new_tracks, count(*) FILTER (state = 'orphan') AS orphan_tracks,
    count(*) FILTER (state = 'changed') AS changed_tracks, count(*) FILTER (state = 'unchanged') AS unchanged_tracks,
    count(*) FILTER (state = 'stale') AS stale_tracks
FROM judged
GROUP BY loaded_at"""
