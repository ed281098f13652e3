"""DuckDB SQL queries that reproduce the final results of the streaming jobs in ``files``."""

from trackledger.plans.common_sql import (
    CURRENT_ROWS,
    HISTORY,
    LOADED_LINES,
    STAGED,
    START,
    flatten_json,
    latest_per_key,
    filter_valid,
    build_scd2_versions,
)

_LANDED = flatten_json(LOADED_LINES, "raw_track_data")

STREAM_FILES_INTO_STAGING = f"""
SELECT file_path, loaded_at, count(*) AS row_count, count(*) FILTER (is_valid) AS valid_count,
    count(DISTINCT track_id) AS track_count
FROM {_LANDED}
GROUP BY ALL"""

_OBSERVATIONS = latest_per_key(
    filter_valid(_LANDED), "track_id, loaded_at", "file_path", "raw_track_data"
)
STREAM_FILES_INTO_DIMENSION = f"SELECT {HISTORY} FROM {build_scd2_versions(_OBSERVATIONS, 'track_id', 'loaded_at', 'row_hash')}"

STREAM_DETECT_CHANGES = f"""
SELECT track_id, file_path, loaded_at, s.row_hash,
    CASE WHEN c.row_hash IS NULL THEN 'unknown'
         WHEN loaded_at <= {START} THEN 'stale'
         ELSE 'changed' END AS change_type,
    track_sk, s.popularity::BIGINT - c.popularity AS popularity_change
FROM {STAGED} s LEFT JOIN {CURRENT_ROWS} c USING (track_id)
WHERE is_valid AND s.row_hash IS DISTINCT FROM c.row_hash"""
