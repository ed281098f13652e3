"""DuckDB SQL equivalents of the ``merging`` jobs."""

from trackledger.plans.common_sql import (
    ATTRIBUTES,
    CURRENT_ROWS,
    END,
    HISTORY,
    LOADED_LINES,
    MERGED_FILES,
    LATEST_STAGED,
    START,
    VALIDITY,
    flatten_json,
    latest_per_key,
    filter_valid,
)

_RUN_TIME = "TIMESTAMP '2024-09-01'"


def merged(records: str) -> str:
    """Return SQL for ``track_dim`` after merging ``records`` (one per track and ``loaded_at``) in load order."""
    return f"""(
    WITH RECURSIVE
    queue AS MATERIALIZED (
        SELECT {ATTRIBUTES}, row_hash, loaded_at, row_number() OVER (PARTITION BY track_id ORDER BY loaded_at) AS turn
        FROM {records}
    ),
    replay(track_id, turn, adds, held_hash, held_since) AS (
        SELECT track_id, 0::BIGINT, false, c.row_hash, c.{START}
        FROM (SELECT DISTINCT track_id FROM queue) LEFT JOIN {CURRENT_ROWS} c USING (track_id)
        UNION ALL
        SELECT q.track_id, q.turn, held_hash IS NULL OR (q.row_hash <> held_hash AND loaded_at > held_since) AS takes,
            if(takes, q.row_hash, held_hash), if(takes, loaded_at, held_since)
        FROM replay r JOIN queue q ON q.track_id = r.track_id AND q.turn = r.turn + 1
    ),
    added AS (SELECT queue.* FROM queue JOIN replay USING (track_id, turn) WHERE adds)
    SELECT d.* REPLACE (
        coalesce(closed_at, {END}) AS {END},
        is_current_flag AND closed_at IS NULL AS is_current_flag,
        if(closed_at IS NULL, updated_at, {_RUN_TIME}) AS updated_at)
    FROM track_dim d
    LEFT JOIN (SELECT track_id, min(loaded_at) AS closed_at, true AS flagged FROM added GROUP BY track_id) a
        ON a.track_id = d.track_id AND a.flagged = d.is_current_flag
    UNION ALL BY NAME
    SELECT (SELECT coalesce(max(track_sk), 0) FROM track_dim) + row_number() OVER (ORDER BY track_id, turn) AS track_sk,
        {ATTRIBUTES}, row_hash, loaded_at AS {START}, lead(loaded_at) OVER chain AS {END},
        lead(loaded_at) OVER chain IS NULL AS is_current_flag,
        (coalesce(highest, 0) + row_number() OVER chain)::SMALLINT AS version_number,
        {_RUN_TIME} AS created_at, {_RUN_TIME} AS updated_at
    FROM added LEFT JOIN (SELECT track_id, max(version_number) AS highest FROM track_dim GROUP BY ALL) USING (track_id)
    WINDOW chain AS (PARTITION BY track_id ORDER BY turn))"""


MERGE_STAGING_INTO_DIMENSION = f"SELECT * FROM {merged(LATEST_STAGED)}"

STALE_STAGED_RECORDS = f"""
SELECT file_path, loaded_at, {ATTRIBUTES}, row_hash
FROM {LATEST_STAGED} s
WHERE EXISTS (
    FROM {CURRENT_ROWS} c WHERE c.track_id = s.track_id AND c.row_hash <> s.row_hash AND loaded_at <= {START}
)"""

CREATE_TABLES_AND_FIRST_LOAD = f"""
SELECT row_number() OVER (ORDER BY track_id) AS track_sk, {ATTRIBUTES}, row_hash, loaded_at AS {START},
    NULL::TIMESTAMP AS {END}, true AS is_current_flag, 1::SMALLINT AS version_number,
    {_RUN_TIME} AS created_at, {_RUN_TIME} AS updated_at
FROM {LATEST_STAGED}"""

_LANDED = filter_valid(flatten_json(LOADED_LINES, "raw_track_data"))
LANDED_OBSERVATIONS = latest_per_key(
    _LANDED, "track_id, loaded_at", "file_path", "raw_track_data"
)
LOAD_AND_MERGE_LANDED_FILES = f"SELECT {HISTORY} FROM {merged(LANDED_OBSERVATIONS)}"

_UNMERGED = f"(FROM (FROM tracks_staging UNION ALL BY NAME FROM {LOADED_LINES}) WHERE file_path NOT IN {MERGED_FILES})"
_PENDING_RECORDS = filter_valid(flatten_json(_UNMERGED, "raw_track_data"))
RESUME_AFTER_STOPPED_RUN = f"""
SELECT track_id, track_name, popularity, album_id, row_hash, {VALIDITY}
FROM {merged(latest_per_key(_PENDING_RECORDS, "track_id", "loaded_at", "file_path", "raw_track_data"))}"""

_COUNTS = """count(*) AS row_count, count(*) FILTER (is_current_flag) AS flagged_count,
    count(DISTINCT track_id) AS track_count"""
PUBLISH_DIMENSION_ATOMICALLY = f"""
SELECT unnest(['before', 'after_stop', 'previous']) AS moment, {_COUNTS} FROM track_dim
UNION ALL
SELECT 'after_restart', {_COUNTS} FROM {merged(LATEST_STAGED)}"""
