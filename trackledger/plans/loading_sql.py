"""DuckDB SQL equivalents of the queries in ``loading``."""

from trackledger.plans.common_sql import ATTRIBUTES, LINES, LOADED_LINES, flatten_json

# Files are newline-delimited, so landing replaces embedded line feeds with carriage returns.
COPY_FILES_INTO_STAGING = f"""
SELECT file_path, loaded_at, replace(raw_track_data, chr(10), chr(13)) AS raw_track_data, track_id, row_hash
FROM {flatten_json(LOADED_LINES, "raw_track_data")}"""

SKIPPED_FILE_LINES = f"""
SELECT file_path, loaded_at, replace(line_text, chr(10), chr(13)) AS broken_line, count(*) AS occurrences
FROM {LINES}
WHERE is_broken
GROUP BY ALL"""

_APPENDED = f"""(
    SELECT *, false AS appended FROM tracks_staging
    UNION ALL BY NAME
    SELECT *, true AS appended FROM {LOADED_LINES}
    WHERE starts_with(file_path, 'raw/tracks/tracks_202407')
        AND file_path NOT IN (SELECT file_path FROM tracks_staging))"""
APPEND_FILES_BY_PATH = f"""
SELECT file_path, loaded_at, count(*) AS row_count, count(DISTINCT track_id) AS track_count, appended
FROM {flatten_json(_APPENDED, "raw_track_data")}
GROUP BY ALL"""

CLEAR_MERGED_STAGING = """
SELECT file_path, loaded_at, count(*) FILTER (consumed) AS rows_removed, count(*) FILTER (NOT consumed) AS rows_left
FROM (
    SELECT *, EXISTS (
        FROM load_log l
        WHERE l.file_path = s.file_path AND step_name = 'merge' AND outcome = 'ok' AND logged_at >= s.loaded_at
    ) AS consumed
    FROM tracks_staging s
)
GROUP BY ALL"""

COMPACT_LANDING_ARCHIVE = f"""
SELECT loaded_at::DATE AS load_date, {ATTRIBUTES}, count(*) AS copies, min(file_path) AS first_file_path
FROM {flatten_json(LOADED_LINES, "raw_track_data")}
WHERE is_valid
GROUP BY ALL"""
